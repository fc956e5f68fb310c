-- Type 2 table built from the feed alone.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS nxt,
             min(load_date) OVER (PARTITION BY Customer_id) AS first_ld
      FROM f WHERE Customer_id IS NOT NULL),
k AS (SELECT DISTINCT Customer_id, first_ld FROM n)
SELECT Customer_id, Name, Address, load_date AS Start_date, nxt AS End_date, nxt IS NULL AS Is_current FROM n
UNION ALL SELECT Customer_id, Name, Address, load_date, NULL, true FROM f WHERE Customer_id IS NULL
