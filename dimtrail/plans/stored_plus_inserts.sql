-- Stored Type 2 rows plus the insert rows of one load's change set.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM customer_scd2
UNION ALL
SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01',
       CASE WHEN b.Customer_id IS NULL OR b.seq = k.last_seq THEN NULL ELSE DATE '2024-02-01' END,
       b.Customer_id IS NULL OR b.seq = k.last_seq
FROM b LEFT JOIN k USING (Customer_id)
