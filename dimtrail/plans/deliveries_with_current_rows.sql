-- One load's deliveries left-joined to the open Type 2 versions.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT b.seq, b.Customer_id AS CustomerID, b.Name, b.Address, s.Name AS stored_Name,
       s.Address AS stored_Address, s.Start_date AS stored_Start_date
FROM b LEFT JOIN (SELECT * FROM customer_scd2 WHERE Is_current) s ON s.Customer_id = b.Customer_id
