-- Current table after a Type 1 overwrite with the whole feed.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS nxt,
             min(load_date) OVER (PARTITION BY Customer_id) AS first_ld
      FROM f WHERE Customer_id IS NOT NULL),
k AS (SELECT DISTINCT Customer_id, first_ld FROM n)
SELECT s.* FROM customer_scd4_current s
WHERE s.Customer_id IS NULL OR s.Customer_id NOT IN (SELECT Customer_id FROM k)
UNION ALL SELECT Customer_id, Name, Address FROM n WHERE nxt IS NULL
UNION ALL SELECT Customer_id, Name, Address FROM f WHERE Customer_id IS NULL
