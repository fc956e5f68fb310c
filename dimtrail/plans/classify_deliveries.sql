-- Each delivery of one load labelled matched (stored current row exists) or new.
WITH b AS (SELECT DISTINCT ON (seq) seq, CustomerID AS Customer_id, Name, Address
           FROM customer_updates WHERE load_date = DATE '2024-02-01'),
k AS (SELECT Customer_id, max(seq) AS last_seq FROM b WHERE Customer_id IS NOT NULL GROUP BY 1)
SELECT b.seq, b.Customer_id,
       CASE WHEN b.Customer_id IN (SELECT Customer_id FROM customer_scd2 WHERE Is_current AND Customer_id IS NOT NULL)
            THEN 'matched' ELSE 'new' END AS kind
FROM b
