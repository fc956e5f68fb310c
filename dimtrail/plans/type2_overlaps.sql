-- Keys whose Type 2 intervals overlap, with the number of overlapping pairs (brute force).
WITH r AS (SELECT row_number() OVER () AS rid, * FROM customer_scd2
           WHERE Customer_id IS NOT NULL AND (End_date IS NULL OR End_date > Start_date))
SELECT a.Customer_id, count(*) AS pairs
FROM r a JOIN r b ON a.Customer_id = b.Customer_id AND a.rid < b.rid
WHERE a.Start_date < coalesce(b.End_date, DATE '9999-12-31')
  AND b.Start_date < coalesce(a.End_date, DATE '9999-12-31')
GROUP BY 1
