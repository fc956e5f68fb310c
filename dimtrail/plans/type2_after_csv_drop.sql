-- Next Type 2 table after applying the parsed CSV rows of 2024-02-01 in (file_name, line_no)
-- order; expects the parsed rows as a table named parsed.
WITH b AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS ord
           FROM parsed WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(ord) AS last_ord FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT s.* FROM customer_scd2 s
WHERE NOT coalesce(s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k), false)
UNION ALL
SELECT s.Customer_id, s.Name, s.Address, s.Start_date, DATE '2024-02-01', false
FROM customer_scd2 s WHERE s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k)
UNION ALL
SELECT b.Customer_id, b.Name, b.Address, DATE '2024-02-01',
       CASE WHEN b.Customer_id IS NULL OR b.ord = k.last_ord THEN NULL ELSE DATE '2024-02-01' END,
       b.Customer_id IS NULL OR b.ord = k.last_ord
FROM b LEFT JOIN k USING (Customer_id)
