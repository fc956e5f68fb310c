-- A full recount of the Type 2 table as it stands after each load.
WITH f AS (SELECT DISTINCT seq, CustomerID AS k, Address, load_date FROM customer_updates),
x AS (SELECT DISTINCT load_date AS day FROM f),
fed AS (SELECT x.day, f.k, f.Address,
               f.k IS NULL OR row_number() OVER (PARTITION BY x.day, f.k ORDER BY load_date DESC, seq DESC) = 1 AS cur
        FROM x JOIN f ON f.load_date <= x.day),
stored AS (SELECT x.day, s.Customer_id AS k, s.Address, coalesce(s.Is_current, false) AND
                  NOT EXISTS (SELECT 1 FROM f WHERE f.k = s.Customer_id AND f.load_date <= x.day) AS cur
           FROM x, customer_scd2 s),
t AS (SELECT * FROM fed UNION ALL SELECT * FROM stored)
SELECT day AS load_date, count(*) AS versions, count(*) FILTER (WHERE cur) AS current_versions,
       count(DISTINCT k) FILTER (WHERE cur) AS customers,
       count(*) FILTER (WHERE cur AND Address IS NULL) AS no_address
FROM t GROUP BY 1
