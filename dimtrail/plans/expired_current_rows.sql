-- Stored current rows of batch keys, closed on the effective date.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT s.Customer_id, s.Name, s.Address, s.Start_date, DATE '2024-02-01' AS End_date, false AS Is_current
FROM customer_scd2 s WHERE s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k)
