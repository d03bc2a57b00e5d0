-- Text beyond its width, numbers beyond their range, and unlisted roles.
WITH cells AS (
    FROM order_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), findings (column_name, bad_value, violation) AS (
    SELECT column_name, cell, 'too_long'
    FROM cells
    WHERE length(cell) > CASE
        WHEN column_name = 'postal_code' THEN 10
        WHEN column_name IN ('customer_id', 'product_id', 'order_id', 'order_priority') THEN 20
        WHEN column_name IN (
            'segment', 'city', 'state', 'country', 'market', 'region', 'category', 'sub_category', 'ship_mode'
        ) THEN 50
        WHEN column_name IN ('customer_name', 'product_name') THEN 100
    END
    UNION ALL
    SELECT column_name, cell, 'out_of_range'
    FROM cells
    WHERE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND abs(try_cast(cell AS DOUBLE)) >= CASE
            WHEN column_name = 'discount' THEN 999.995
            WHEN column_name IN ('sales', 'profit', 'shipping_cost') THEN 99999999.995
        END
    UNION ALL
    SELECT 'order_type', order_type, 'not_listed' FROM dw_dates WHERE order_type NOT IN ('Order', 'Ship')
)
SELECT column_name, bad_value, violation, count(*) AS row_count FROM findings GROUP BY ALL
