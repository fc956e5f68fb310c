-- One load's deliveries stamped with the load's effective date.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT seq, Customer_id, Name, Address, DATE '2024-02-01' AS effective_date FROM b
