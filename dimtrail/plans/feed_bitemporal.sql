-- What was believed on each load day about each delivery's end, brought together into intervals.
WITH d AS (SELECT DISTINCT seq, CustomerID AS Customer_id, Name, Address, load_date, changed_at,
                  CAST(changed_at AS DATE) AS e FROM customer_updates),
x AS (SELECT DISTINCT load_date AS day FROM customer_updates),
believed AS (SELECT d.seq, x.day, lead(d.e) OVER (PARTITION BY x.day, d.Customer_id
                                                  ORDER BY d.changed_at, d.seq) AS valid_to
             FROM d JOIN x ON d.load_date <= x.day WHERE d.Customer_id IS NOT NULL),
held AS (SELECT seq, valid_to, min(day) AS known_from, max(day) AS last_day FROM believed GROUP BY 1, 2)
SELECT d.seq, d.Customer_id, d.Name, d.Address, d.e AS valid_from, held.valid_to, held.known_from,
       (SELECT min(day) FROM x WHERE day > held.last_day) AS known_to
FROM held JOIN d USING (seq) WHERE held.valid_to IS NULL OR held.valid_to > d.e
UNION ALL
SELECT seq, Customer_id, Name, Address, e, NULL, load_date, NULL FROM d WHERE Customer_id IS NULL
