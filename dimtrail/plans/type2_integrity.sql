-- Type 2 rows and keys breaking the versioning invariants.
SELECT NULL::BIGINT AS Customer_id, 'null_key' AS rule, count(*) AS n_rows
FROM customer_scd2 WHERE Customer_id IS NULL HAVING count(*) > 0
UNION ALL SELECT Customer_id, 'several_current', count(*) FROM customer_scd2
  WHERE Customer_id IS NOT NULL AND Is_current GROUP BY 1 HAVING count(*) > 1
UNION ALL SELECT Customer_id, 'null_flag', count(*) FROM customer_scd2
  WHERE Customer_id IS NOT NULL AND Is_current IS NULL GROUP BY 1
UNION ALL SELECT Customer_id, 'open_not_current', count(*) FROM customer_scd2
  WHERE Customer_id IS NOT NULL AND End_date IS NULL AND Is_current = false GROUP BY 1
UNION ALL SELECT Customer_id, 'closed_but_current', count(*) FROM customer_scd2
  WHERE Customer_id IS NOT NULL AND End_date IS NOT NULL AND Is_current GROUP BY 1
UNION ALL SELECT Customer_id, 'ends_before_start', count(*) FROM customer_scd2
  WHERE Customer_id IS NOT NULL AND End_date < Start_date GROUP BY 1
