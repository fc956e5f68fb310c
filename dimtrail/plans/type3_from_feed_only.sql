-- Type 3 table built from the feed alone: per key the first Name, the last Address and the
-- one before it; each NULL-key delivery its own row.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY Customer_id ORDER BY load_date DESC, seq DESC) AS rk_desc,
                row_number() OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS rk
      FROM f WHERE Customer_id IS NOT NULL)
SELECT l.Customer_id, fr.Name, l.Address AS Current_Address, p.Address AS Previous_Address
FROM r l LEFT JOIN r p ON p.Customer_id = l.Customer_id AND p.rk_desc = 2
JOIN r fr ON fr.Customer_id = l.Customer_id AND fr.rk = 1
WHERE l.rk_desc = 1
UNION ALL SELECT Customer_id, Name, Address, NULL FROM f WHERE Customer_id IS NULL
