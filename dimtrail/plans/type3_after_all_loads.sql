-- Type 3 table after applying every load in (load_date, seq) order.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY Customer_id ORDER BY load_date DESC, seq DESC) AS rk_desc,
                row_number() OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS rk,
                count(*) OVER (PARTITION BY Customer_id) AS n
      FROM f WHERE Customer_id IS NOT NULL),
kv AS (SELECT l.Customer_id, l.n, l.Address AS last_addr, p.Address AS prev_addr, fr.Name AS first_name
       FROM r l LEFT JOIN r p ON p.Customer_id = l.Customer_id AND p.rk_desc = 2
       JOIN r fr ON fr.Customer_id = l.Customer_id AND fr.rk = 1
       WHERE l.rk_desc = 1)
SELECT s.* FROM customer_scd3 s
WHERE s.Customer_id IS NULL OR s.Customer_id NOT IN (SELECT Customer_id FROM kv)
UNION ALL
SELECT s.Customer_id, s.Name, kv.last_addr, CASE WHEN kv.n > 1 THEN kv.prev_addr ELSE s.Current_Address END
FROM customer_scd3 s JOIN kv USING (Customer_id)
UNION ALL
SELECT kv.Customer_id, kv.first_name, kv.last_addr, CASE WHEN kv.n > 1 THEN kv.prev_addr END
FROM kv WHERE kv.Customer_id NOT IN (SELECT Customer_id FROM customer_scd3 WHERE Customer_id IS NOT NULL)
UNION ALL
SELECT Customer_id, Name, Address, NULL FROM f WHERE Customer_id IS NULL
