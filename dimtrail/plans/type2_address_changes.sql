-- Customers whose valid address differs between 2023-01-01 and 2023-12-31.
WITH r AS (SELECT DISTINCT * FROM customer_scd2 WHERE Customer_id IS NOT NULL),
a AS (SELECT Customer_id,
        count(*) FILTER (WHERE Start_date <= DATE '2023-01-01' AND (End_date IS NULL OR End_date > DATE '2023-01-01')) AS n1,
        count(*) FILTER (WHERE Start_date <= DATE '2023-12-31' AND (End_date IS NULL OR End_date > DATE '2023-12-31')) AS n2,
        max(Address) FILTER (WHERE Start_date <= DATE '2023-01-01' AND (End_date IS NULL OR End_date > DATE '2023-01-01')) AS a1,
        max(Address) FILTER (WHERE Start_date <= DATE '2023-12-31' AND (End_date IS NULL OR End_date > DATE '2023-12-31')) AS a2
      FROM r GROUP BY 1)
SELECT Customer_id, a1 AS address_before, a2 AS address_after, n1 = 1 AS valid_before,
       n2 = 1 AS valid_after
FROM a WHERE n1 <= 1 AND n2 <= 1 AND (n1 = 1 OR n2 = 1)
  AND (a1 IS DISTINCT FROM a2 OR (n1 = 1) <> (n2 = 1))
