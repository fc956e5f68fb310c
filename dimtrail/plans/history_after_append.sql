-- Stored Type 4 history plus one load's archived rows.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1),
touched AS (SELECT s.* FROM customer_scd4_current s WHERE s.Customer_id IN (SELECT Customer_id FROM k)),
hist AS (SELECT Customer_id, Name, Address, DATE '2024-02-01' AS Modify_on FROM touched
         UNION ALL
         SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01' FROM b JOIN k USING (Customer_id)
         WHERE b.seq <> k.last_seq),
lastrow AS (SELECT b.Customer_id, b.Name, b.Address FROM b JOIN k ON b.seq = k.last_seq)
SELECT * FROM customer_scd4_history UNION ALL SELECT * FROM hist
