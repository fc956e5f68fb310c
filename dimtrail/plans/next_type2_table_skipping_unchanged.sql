-- Next Type 2 table after load 2024-02-01, ignoring rows that repeat the key's state before
-- them (its previous batch row, else its single current row); keys without exactly one
-- current row keep their first row, and NULL keys keep every row.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
cur AS (SELECT Customer_id, count(*) AS n, min(Name) AS nm, min(Address) AS ad
        FROM customer_scd2 WHERE Is_current AND Customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(Name) OVER w AS pn, lag(Address) OVER w AS pa, row_number() OVER w AS rn
      FROM b WHERE Customer_id IS NOT NULL WINDOW w AS (PARTITION BY Customer_id ORDER BY seq)),
kept AS (SELECT l.seq, l.Customer_id, l.Name, l.Address FROM l LEFT JOIN cur USING (Customer_id)
         WHERE NOT coalesce(CASE WHEN l.rn > 1
                   THEN l.Name IS NOT DISTINCT FROM l.pn AND l.Address IS NOT DISTINCT FROM l.pa
                   ELSE cur.n = 1 AND l.Name IS NOT DISTINCT FROM cur.nm AND l.Address IS NOT DISTINCT FROM cur.ad END,
                   false)
         UNION ALL SELECT seq, Customer_id, Name, Address FROM b WHERE Customer_id IS NULL),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM kept WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT s.* FROM customer_scd2 s
WHERE NOT coalesce(s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k), false)
UNION ALL
SELECT s.Customer_id, s.Name, s.Address, s.Start_date, DATE '2024-02-01', false
FROM customer_scd2 s WHERE s.Is_current AND s.Customer_id IN (SELECT Customer_id FROM k)
UNION ALL
SELECT kept.Customer_id, kept.Name, kept.Address, DATE '2024-02-01',
       CASE WHEN kept.Customer_id IS NULL OR kept.seq = k.last_seq THEN NULL ELSE DATE '2024-02-01' END,
       kept.Customer_id IS NULL OR kept.seq = k.last_seq
FROM kept LEFT JOIN k USING (Customer_id)
