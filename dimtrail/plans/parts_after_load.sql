-- Rows per part of the next Type 2 table, and whether load 2024-02-01 names a key of the part.
WITH b AS (SELECT DISTINCT seq, CustomerID AS k FROM customer_updates WHERE load_date = DATE '2024-02-01'),
p AS (SELECT Customer_id AS k, Is_current AND coalesce(Customer_id NOT IN (SELECT k FROM b WHERE k IS NOT NULL), true) AS cur
      FROM customer_scd2
      UNION ALL SELECT k, k IS NULL OR seq = max(seq) OVER (PARTITION BY k) FROM b),
named AS (SELECT coalesce(((k % 256) + 256) % 256, -1) AS part, cur FROM p)
SELECT CAST(part AS INTEGER) AS part, count(*) AS n_rows, count(*) FILTER (WHERE cur) AS n_current,
       part IN (SELECT coalesce(((k % 256) + 256) % 256, -1) FROM b) AS written
FROM named GROUP BY part
