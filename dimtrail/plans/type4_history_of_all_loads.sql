-- History rows appended by applying every load to the Type 4 tables.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS nxt,
             min(load_date) OVER (PARTITION BY Customer_id) AS first_ld
      FROM f WHERE Customer_id IS NOT NULL),
k AS (SELECT DISTINCT Customer_id, first_ld FROM n)
SELECT s.Customer_id, s.Name, s.Address, k.first_ld AS Modify_on
FROM customer_scd4_current s JOIN k USING (Customer_id)
UNION ALL SELECT Customer_id, Name, Address, nxt FROM n WHERE nxt IS NOT NULL
