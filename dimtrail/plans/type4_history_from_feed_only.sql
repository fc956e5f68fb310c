-- History rows a Type 4 first load from the feed alone archives: every delivery of a key
-- except its last, dated with the load date of the key's next delivery.
WITH f AS (SELECT DISTINCT ON (seq) seq, load_date, CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) AS nxt
      FROM f WHERE Customer_id IS NOT NULL)
SELECT Customer_id, Name, Address, nxt AS Modify_on FROM n WHERE nxt IS NOT NULL
