-- Batch states of load 2024-02-01 replaced within the load, as history rows.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01' AS Modify_on
FROM b JOIN k USING (Customer_id) WHERE b.seq <> k.last_seq
