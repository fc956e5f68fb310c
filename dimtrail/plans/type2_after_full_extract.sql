-- Type 2 table after a complete extract (each customer's last delivery) on 2024-04-01.
WITH x AS (SELECT DISTINCT ON (CustomerID) CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE CustomerID IS NOT NULL
           ORDER BY CustomerID, load_date DESC, seq DESC),
s AS (SELECT s.*, coalesce(s.Is_current, false) AND s.Customer_id IS NOT NULL AS held,
             EXISTS (SELECT 1 FROM x WHERE x.Customer_id = s.Customer_id
                     AND x.Name IS NOT DISTINCT FROM s.Name
                     AND x.Address IS NOT DISTINCT FROM s.Address) AS same
      FROM customer_scd2 s)
SELECT Customer_id, Name, Address, Start_date,
       CASE WHEN held AND NOT same THEN DATE '2024-04-01' ELSE End_date END,
       CASE WHEN held AND NOT same THEN false ELSE Is_current END
FROM s
UNION ALL
SELECT Customer_id, Name, Address, DATE '2024-04-01', NULL, true FROM x
WHERE Customer_id NOT IN (SELECT Customer_id FROM s WHERE held AND same)
