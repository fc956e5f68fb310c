-- The Type 2 table after all loads, with each customer's current address on every version.
WITH f AS (SELECT DISTINCT seq, CustomerID AS Customer_id, Name, Address, load_date FROM customer_updates),
opened AS (SELECT Customer_id, Name, Address, load_date AS Start_date,
                  CASE WHEN Customer_id IS NOT NULL
                       THEN lead(load_date) OVER (PARTITION BY Customer_id ORDER BY load_date, seq) END AS End_date
           FROM f),
first AS (SELECT Customer_id, min(load_date) AS d FROM f WHERE Customer_id IS NOT NULL GROUP BY 1),
t AS (SELECT s.Customer_id, s.Name, s.Address, s.Start_date,
             CASE WHEN s.Is_current AND d IS NOT NULL THEN d ELSE s.End_date END AS End_date,
             CASE WHEN s.Is_current AND d IS NOT NULL THEN false ELSE s.Is_current END AS Is_current
      FROM customer_scd2 s LEFT JOIN first USING (Customer_id)
      UNION ALL SELECT *, End_date IS NULL FROM opened),
now AS (SELECT Customer_id, min(Address) AS Address FROM t WHERE Is_current GROUP BY 1 HAVING count(*) = 1)
SELECT t.*, CASE WHEN t.Customer_id IS NULL THEN t.Address ELSE now.Address END AS Current_Address
FROM t LEFT JOIN now USING (Customer_id)
