-- Keys whose open Type 2 version and Type 4 current row disagree.
WITH l AS (SELECT Customer_id, count(*) AS n, min(Name) AS nm, min(Address) AS ad
           FROM customer_scd2 WHERE Is_current AND Customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT Customer_id, count(*) AS n, min(Name) AS nm, min(Address) AS ad
      FROM customer_scd4_current WHERE Customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT Customer_id,
        CASE WHEN l.n > 1 OR r.n > 1 THEN 'ambiguous'
             WHEN r.n IS NULL THEN 'only_scd2'
             WHEN l.n IS NULL THEN 'only_scd4'
             WHEN l.nm IS DISTINCT FROM r.nm OR l.ad IS DISTINCT FROM r.ad THEN 'differs' END AS status
      FROM l FULL OUTER JOIN r USING (Customer_id))
SELECT * FROM s WHERE status IS NOT NULL
