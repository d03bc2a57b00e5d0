-- Every staged date in each role that it plays.
-- Leaves out: date_id
WITH staged_dates AS (
    SELECT order_date AS full_date, 'Order' AS order_type FROM staged_lines
    UNION
    SELECT ship_date, 'Ship' FROM staged_lines
)
SELECT
    full_date,
    year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day,
    order_type
FROM staged_dates
