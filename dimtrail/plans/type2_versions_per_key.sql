-- Per customer: versions, distinct addresses, first and last start.
SELECT Customer_id, count(*) AS versions, count(DISTINCT Address) AS addresses,
       min(Start_date) AS first_start, max(Start_date) AS last_start
FROM customer_scd2 WHERE Customer_id IS NOT NULL GROUP BY 1
