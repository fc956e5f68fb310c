-- Next Type 2 table after load 2024-02-01: untouched rows, expired current rows, new versions.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT s.* FROM customer_scd2 s
WHERE NOT coalesce(s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k), false)
UNION ALL
SELECT s.Customer_id, s.Name, s.Address, s.Start_date, DATE '2024-02-01', false
FROM customer_scd2 s WHERE s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k)
UNION ALL
SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01',
       CASE WHEN b.Customer_id IS NULL OR b.seq = k.last_seq THEN NULL ELSE DATE '2024-02-01' END,
       b.Customer_id IS NULL OR b.seq = k.last_seq
FROM b LEFT JOIN k USING (Customer_id)
