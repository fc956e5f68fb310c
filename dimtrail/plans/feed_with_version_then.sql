-- Each delivery with the stored version valid on the day the source changed it.
WITH d AS (SELECT DISTINCT ON (seq) seq, CustomerID, changed_at FROM customer_updates
           WHERE CustomerID IS NOT NULL),
v AS (SELECT DISTINCT * FROM customer_scd2 WHERE Customer_id IS NOT NULL)
SELECT d.seq, d.CustomerID AS Customer_id, d.changed_at, v.Name AS stored_Name,
       v.Address AS stored_Address, v.Start_date AS stored_Start_date
FROM d LEFT JOIN v ON v.Customer_id = d.CustomerID
  AND v.Start_date <= CAST(d.changed_at AS DATE)
  AND (v.End_date IS NULL OR v.End_date > CAST(d.changed_at AS DATE))
