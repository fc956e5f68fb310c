-- Type 2 history with consecutive identical versions of a key collapsed.
WITH r AS (SELECT DISTINCT * FROM customer_scd2),
l AS (SELECT *, lag(Name) OVER w AS pn, lag(Address) OVER w AS pa, lag(End_date) OVER w AS pe,
             row_number() OVER w AS rn
      FROM r WHERE Customer_id IS NOT NULL
      WINDOW w AS (PARTITION BY Customer_id ORDER BY Start_date, End_date NULLS LAST,
                   Name NULLS FIRST, Address NULLS FIRST, Is_current NULLS FIRST)),
g AS (SELECT *, sum(CASE WHEN rn > 1 AND Name IS NOT DISTINCT FROM pn
                          AND Address IS NOT DISTINCT FROM pa AND Start_date = pe THEN 0 ELSE 1 END)
                 OVER (PARTITION BY Customer_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS grp
      FROM l),
b AS (SELECT Customer_id, grp, min(rn) AS frn, max(rn) AS lrn FROM g GROUP BY 1, 2)
SELECT f.Customer_id, f.Name, f.Address, f.Start_date, l.End_date, l.Is_current
FROM b JOIN g f ON f.Customer_id = b.Customer_id AND f.rn = b.frn
       JOIN g l ON l.Customer_id = b.Customer_id AND l.rn = b.lrn
UNION ALL SELECT * FROM r WHERE Customer_id IS NULL
