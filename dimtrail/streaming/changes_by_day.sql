-- Deliveries per day of change; late ones were changed over 48 hours before their load's day.
SELECT CAST(changed_at AS DATE) AS change_date,
       count(*) FILTER (WHERE changed_at >= load_date - INTERVAL 48 HOURS) AS on_time,
       count(*) FILTER (WHERE changed_at < load_date - INTERVAL 48 HOURS) AS late
FROM (SELECT DISTINCT seq, changed_at, load_date FROM customer_updates) GROUP BY 1
