-- Per-load data-quality counts for the change feed.
WITH d AS (SELECT DISTINCT ON (seq) * FROM customer_updates),
r AS (SELECT load_date, count(*) AS n_rows FROM customer_updates GROUP BY 1)
SELECT r.load_date, r.n_rows AS rows, count(*) AS deliveries, r.n_rows - count(*) AS repeated,
       count(*) FILTER (WHERE d.CustomerID IS NULL) AS null_keys,
       count(*) FILTER (WHERE d.Name IS NULL) AS null_names,
       count(*) FILTER (WHERE d.Address IS NULL) AS null_addresses,
       count(*) FILTER (WHERE d.Name = '' OR d.Address = '') AS empty_text,
       count(DISTINCT d.CustomerID) AS keys
FROM r JOIN d USING (load_date) GROUP BY r.load_date, r.n_rows
