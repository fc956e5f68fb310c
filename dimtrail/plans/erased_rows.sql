-- Rows per table of the customers whose last delivery has no name or no address.
WITH last AS (SELECT DISTINCT ON (CustomerID) CustomerID AS k, Name, Address FROM customer_updates
              WHERE CustomerID IS NOT NULL ORDER BY CustomerID, load_date DESC, seq DESC),
asked AS (SELECT k FROM last WHERE Name IS NULL OR Address IS NULL),
held AS (SELECT Customer_id AS k, 'customer_scd2' AS t FROM customer_scd2
         UNION ALL SELECT Customer_id, 'customer_scd3' FROM customer_scd3
         UNION ALL SELECT Customer_id, 'customer_scd4_current' FROM customer_scd4_current
         UNION ALL SELECT Customer_id, 'customer_scd4_history' FROM customer_scd4_history
         UNION ALL SELECT CustomerID, 'customer_updates' FROM customer_updates
         UNION ALL SELECT k, 'batch_csv_lines' FROM batch_csv_lines JOIN asked
                   ON split_part(line, ',', 1) = CAST(k AS VARCHAR))
SELECT k AS Customer_id, t AS table_name, count(*) AS n_rows FROM held WHERE k IN (SELECT k FROM asked) GROUP BY 1, 2
