-- Type 2 table after applying every load in (load_date, seq) order.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS nxt,
             min(load_date) OVER (PARTITION BY Customer_id) AS first_ld
      FROM f WHERE Customer_id IS NOT NULL),
k AS (SELECT DISTINCT Customer_id, first_ld FROM n)
SELECT s.* FROM customer_scd2 s
WHERE NOT coalesce(s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k), false)
UNION ALL
SELECT s.Customer_id, s.Name, s.Address, s.Start_date, k.first_ld, false
FROM customer_scd2 s JOIN k USING (Customer_id) WHERE s.Is_current
UNION ALL SELECT Customer_id, Name, Address, load_date, nxt, nxt IS NULL FROM n
UNION ALL SELECT Customer_id, Name, Address, load_date, NULL, true FROM f WHERE Customer_id IS NULL
