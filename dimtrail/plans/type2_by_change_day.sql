-- Type 2 table after filing every delivery under the day the source changed it.
WITH f AS (SELECT DISTINCT ON (seq) seq, changed_at, CAST(changed_at AS DATE) AS e,
                  CustomerID AS Customer_id, Name, Address FROM customer_updates),
n AS (SELECT *, lead(e) OVER (PARTITION BY Customer_id ORDER BY changed_at, seq) AS nxt
      FROM f WHERE Customer_id IS NOT NULL),
v AS (SELECT n.*, (SELECT min(s.Start_date) FROM customer_scd2 s
                   WHERE s.Customer_id = n.Customer_id AND s.Start_date > n.e) AS stored FROM n),
c AS (SELECT s.*, (SELECT min(f.e) FROM f
                   WHERE f.Customer_id = s.Customer_id AND f.e >= s.Start_date) AS cut
      FROM customer_scd2 s),
d AS (SELECT *, coalesce(cut < coalesce(End_date, DATE '9999-12-31'), false) AS ends FROM c)
SELECT Customer_id, Name, Address, Start_date, CASE WHEN ends THEN cut ELSE End_date END,
       CASE WHEN ends AND Is_current THEN false ELSE Is_current END
FROM d
UNION ALL
SELECT Customer_id, Name, Address, e, least(nxt, stored), least(nxt, stored) IS NULL FROM v
UNION ALL SELECT Customer_id, Name, Address, e, NULL, true FROM f WHERE Customer_id IS NULL
