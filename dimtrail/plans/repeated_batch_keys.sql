-- Keys a load names more than once.
WITH d AS (SELECT DISTINCT ON (seq) * FROM customer_updates WHERE CustomerID IS NOT NULL)
SELECT load_date, CustomerID AS Customer_id, count(*) AS deliveries, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
