-- Each line joined to its customer's last state on or before the ship date.
WITH states AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM staged_lines
    WHERE customer_id <> 'NULL' AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY row_id DESC, customer_name DESC, segment DESC
    ) = 1
)
SELECT
    line.row_id, line.order_id, line.customer_id, line.ship_date, line.sales,
    states.customer_name AS name_at_ship, states.segment AS segment_at_ship, states.order_date AS known_since
FROM staged_lines AS line
ASOF LEFT JOIN states ON line.customer_id = states.customer_id AND line.ship_date >= states.order_date
