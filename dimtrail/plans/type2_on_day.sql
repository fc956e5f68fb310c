-- Distinct Type 2 rows valid on 2023-06-30.
SELECT Customer_id, Name, Address, Start_date, End_date FROM (SELECT DISTINCT * FROM customer_scd2)
WHERE Customer_id IS NOT NULL AND Start_date <= DATE '2023-06-30'
  AND (End_date IS NULL OR End_date > DATE '2023-06-30')
