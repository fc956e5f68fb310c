-- Stored Type 4 current rows whose key one load names.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM customer_scd4_current WHERE Customer_id IN (SELECT Customer_id FROM k)
