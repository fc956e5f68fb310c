-- What every load changes in the Type 2 table, as that load leaves it.
WITH d AS (SELECT DISTINCT CustomerID AS k, Name, Address, seq, load_date AS l FROM customer_updates),
n AS (SELECT *, lead(l) OVER (PARTITION BY k ORDER BY l, seq) AS next_l,
             row_number() OVER (PARTITION BY k ORDER BY l, seq) AS nth FROM d WHERE k IS NOT NULL)
SELECT next_l, 'expire', k, Name, Address, l, next_l, false FROM n WHERE next_l > l
UNION ALL
SELECT n.l, 'expire', k, s.Name, s.Address, s.Start_date, n.l, false
FROM n JOIN customer_scd2 s ON s.Customer_id = k AND s.Is_current WHERE nth = 1
UNION ALL
SELECT l, 'insert', k, Name, Address, l, CASE WHEN next_l = l THEN l END, next_l IS DISTINCT FROM l
FROM n
UNION ALL
SELECT l, 'insert', k, Name, Address, l, NULL, true FROM d WHERE k IS NULL
