-- Stays at an address where the customer had an earlier stay.
WITH lined AS (
    SELECT Customer_id, Address, Start_date AS day, 0 AS part, coalesce(End_date, DATE '9999-12-31') AS until,
           0 AS seq FROM customer_scd2
    UNION ALL
    SELECT CustomerID, Address, load_date, 1, load_date, seq
    FROM (SELECT DISTINCT CustomerID, Address, load_date, seq FROM customer_updates)),
lived AS (SELECT *, trim(lower(nfc_normalize(Address)), ' ' || chr(9)) AS same FROM lined
          WHERE Customer_id IS NOT NULL AND regexp_matches(Address, '\S')),
ordered AS (SELECT *, row_number() OVER w AS rn, lag(same) OVER w AS before FROM lived
            WINDOW w AS (PARTITION BY Customer_id ORDER BY part, day, until, seq, Address)),
stays AS (SELECT *, row_number() OVER (PARTITION BY Customer_id ORDER BY rn) AS nth FROM ordered
          WHERE before IS NULL OR before <> same),
back AS (SELECT *, lag(nth) OVER (PARTITION BY Customer_id, same ORDER BY nth) AS earlier FROM stays)
SELECT b.Customer_id, b.Address, n.day AS left_on, b.day AS returned_on, b.nth - b.earlier - 1 AS stays_between
FROM back b JOIN stays n ON n.Customer_id = b.Customer_id AND n.nth = b.earlier + 1
