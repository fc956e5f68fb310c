-- Deliveries whose change time precedes the key's preceding delivery's.
WITH d AS (SELECT DISTINCT ON (seq) * FROM customer_updates WHERE CustomerID IS NOT NULL),
l AS (SELECT *, lag(seq) OVER w AS prev_seq, lag(changed_at) OVER w AS prev_changed_at
      FROM d WINDOW w AS (PARTITION BY CustomerID ORDER BY load_date, seq))
SELECT seq, CustomerID AS Customer_id, load_date, changed_at, prev_seq, prev_changed_at
FROM l WHERE changed_at < prev_changed_at
