-- Next Type 3 table after load 2024-02-01.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq, min(seq) AS first_seq, count(*) AS n
      FROM b WHERE Customer_id IS NOT NULL GROUP BY 1),
k2 AS (SELECT k.*, (SELECT max(b2.seq) FROM b b2 WHERE b2.Customer_id = k.Customer_id AND b2.seq < k.last_seq) AS prev_seq FROM k),
kv AS (SELECT k2.Customer_id, k2.n, bl.Address AS last_addr, bp.Address AS prev_addr, bf.Name AS first_name
       FROM k2 JOIN b bl ON bl.seq = k2.last_seq LEFT JOIN b bp ON bp.seq = k2.prev_seq
       JOIN b bf ON bf.seq = k2.first_seq),
shifted AS (SELECT s.Customer_id, s.Name, kv.last_addr AS Current_Address,
                   CASE WHEN kv.n > 1 THEN kv.prev_addr ELSE s.Current_Address END AS Previous_Address
            FROM customer_scd3 s JOIN kv USING (Customer_id)),
inserted AS (SELECT kv.Customer_id, kv.first_name AS Name, kv.last_addr AS Current_Address,
                    CASE WHEN kv.n > 1 THEN kv.prev_addr END AS Previous_Address
             FROM kv WHERE kv.Customer_id NOT IN (SELECT Customer_id FROM customer_scd3 WHERE Customer_id IS NOT NULL)
             UNION ALL
             SELECT Customer_id, Name, Address, NULL FROM b WHERE Customer_id IS NULL)
SELECT s.* FROM customer_scd3 s
WHERE s.Customer_id IS NULL OR s.Customer_id NOT IN (SELECT Customer_id FROM kv)
UNION ALL SELECT * FROM shifted
UNION ALL SELECT * FROM inserted
