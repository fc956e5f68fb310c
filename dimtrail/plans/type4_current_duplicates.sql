-- Keys stored more than once in the Type 4 current table.
SELECT Customer_id, count(*) AS n_rows FROM customer_scd4_current
WHERE Customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
