-- Type 3 rows after load 2024-02-01 for keys the load names more than once.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq, min(seq) AS first_seq, count(*) AS n
      FROM b WHERE Customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
k2 AS (SELECT k.*, (SELECT max(b2.seq) FROM b b2 WHERE b2.Customer_id = k.Customer_id AND b2.seq < k.last_seq) AS prev_seq FROM k),
kv AS (SELECT k2.Customer_id, bl.Address AS last_addr, bp.Address AS prev_addr, bf.Name AS first_name
       FROM k2 JOIN b bl ON bl.seq = k2.last_seq JOIN b bp ON bp.seq = k2.prev_seq
       JOIN b bf ON bf.seq = k2.first_seq)
SELECT s.Customer_id, s.Name, kv.last_addr, kv.prev_addr FROM customer_scd3 s JOIN kv USING (Customer_id)
UNION ALL
SELECT kv.Customer_id, kv.first_name, kv.last_addr, kv.prev_addr FROM kv
WHERE kv.Customer_id NOT IN (SELECT Customer_id FROM customer_scd3 WHERE Customer_id IS NOT NULL)
