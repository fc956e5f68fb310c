-- Every pair of a Type 2 row and a Type 4 interval of one customer that share a day.
WITH m AS (SELECT DISTINCT Customer_id, Modify_on FROM customer_scd4_history),
r AS (SELECT h.*, (SELECT max(Modify_on) FROM m WHERE m.Customer_id = h.Customer_id
                   AND m.Modify_on < h.Modify_on) AS f, h.Modify_on AS t FROM customer_scd4_history h
      UNION ALL BY NAME
      SELECT c.*, (SELECT max(Modify_on) FROM m WHERE m.Customer_id = c.Customer_id) AS f,
             CAST(NULL AS DATE) AS t FROM customer_scd4_current c)
SELECT DISTINCT l.Customer_id, greatest(l.Start_date, coalesce(r.f, l.Start_date)) AS from_date,
       CASE WHEN l.End_date IS NULL THEN r.t WHEN r.t IS NULL THEN l.End_date
            ELSE least(l.End_date, r.t) END AS to_date,
       l.Name, l.Address, r.Name AS scd4_Name, r.Address AS scd4_Address
FROM customer_scd2 l JOIN r USING (Customer_id)
WHERE greatest(l.Start_date, coalesce(r.f, l.Start_date))
      < least(coalesce(l.End_date, DATE '9999-12-31'), coalesce(r.t, DATE '9999-12-31'))
