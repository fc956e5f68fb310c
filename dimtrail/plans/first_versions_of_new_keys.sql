-- Versions opened for batch keys without a stored current row, and NULL keys.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01' AS Start_date,
       CASE WHEN b.Customer_id IS NULL OR b.seq = k.last_seq THEN NULL ELSE DATE '2024-02-01' END AS End_date,
       b.Customer_id IS NULL OR b.seq = k.last_seq AS Is_current
FROM b LEFT JOIN k USING (Customer_id)
WHERE b.Customer_id IS NULL
   OR b.Customer_id NOT IN (SELECT Customer_id FROM customer_scd2 WHERE Is_current AND Customer_id IS NOT NULL)
