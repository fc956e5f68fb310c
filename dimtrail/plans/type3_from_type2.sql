-- Type 3 rows derived from the Type 2 table for keys with exactly one current row.
WITH r AS (SELECT * FROM customer_scd2 WHERE Customer_id IS NOT NULL),
c AS (SELECT Customer_id FROM r WHERE Is_current GROUP BY 1 HAVING count(*) = 1),
nm AS (SELECT Customer_id, Name FROM (
         SELECT Customer_id, Name, row_number() OVER (PARTITION BY Customer_id
                ORDER BY Start_date, End_date NULLS LAST) AS rn FROM r) WHERE rn = 1),
f AS (SELECT Customer_id, Address, Is_current,
             lag(Address) OVER (PARTITION BY Customer_id ORDER BY Start_date, End_date NULLS LAST) AS prev
      FROM r WHERE Is_current IS NOT NULL)
SELECT c.Customer_id, nm.Name, f.Address AS Current_Address, f.prev AS Previous_Address
FROM c JOIN nm USING (Customer_id) JOIN f ON f.Customer_id = c.Customer_id AND f.Is_current
