-- Type 4 current and history rows derived from the Type 2 table.
SELECT 'current' AS target, Customer_id, Name, Address, NULL::DATE AS Modify_on
FROM customer_scd2 WHERE Is_current
UNION ALL
SELECT 'history', Customer_id, Name, Address, End_date FROM customer_scd2 WHERE Is_current = false
