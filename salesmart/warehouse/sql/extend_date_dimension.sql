-- The stored dates and the staged ones that they lack.
-- Leaves out: date_id
WITH staged_dates AS (
    SELECT order_date AS full_date, 'Order' AS order_type FROM staged_lines
    UNION
    SELECT ship_date, 'Ship' FROM staged_lines
)
SELECT date_id AS stored_date_id, full_date, order_type, year, month, day FROM dw_dates
UNION ALL
SELECT NULL, full_date, order_type, year(full_date)::INTEGER, month(full_date)::INTEGER, day(full_date)::INTEGER
FROM (FROM staged_dates EXCEPT SELECT full_date, order_type FROM dw_dates)
