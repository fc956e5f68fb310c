-- Closed Type 2 versions.
SELECT * FROM customer_scd2 WHERE Is_current = false
