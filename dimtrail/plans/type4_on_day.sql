-- Each customer's values on 2023-06-30 from the Type 4 tables.
WITH h AS (SELECT * FROM customer_scd4_history WHERE Customer_id IS NOT NULL AND Modify_on > DATE '2023-06-30'),
m AS (SELECT Customer_id, min(Modify_on) AS m FROM h GROUP BY 1),
c AS (SELECT h.Customer_id, h.Name, h.Address, 'history' AS source
      FROM h JOIN m ON h.Customer_id = m.Customer_id AND h.Modify_on = m.m
      UNION ALL
      SELECT Customer_id, Name, Address, 'current' FROM customer_scd4_current
      WHERE Customer_id IS NOT NULL AND Customer_id NOT IN (SELECT Customer_id FROM m))
SELECT Customer_id, min(Name) AS Name, min(Address) AS Address, min(source) AS source
FROM (SELECT DISTINCT * FROM c) GROUP BY 1 HAVING count(*) = 1
