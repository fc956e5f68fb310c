-- One row per delivery.
SELECT DISTINCT ON (seq) * FROM customer_updates
