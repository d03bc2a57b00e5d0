-- Signed profit by sub-category and discount band.
WITH typed AS (
    SELECT
        if(ltrim(sub_category, ' ') <> '', sub_category, 'NULL') AS sub_category,
        CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(discount AS DOUBLE)) THEN try_cast(discount AS DOUBLE) END AS discount,
        CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(profit AS DECIMAL(38, 4)) END AS profit
    FROM order_export
)
SELECT
    sub_category,
    CASE
        WHEN discount <= 0 THEN 'none' WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.4 THEN 'medium' ELSE 'high'
    END AS discount_band,
    count(*) AS line_count,
    count(*) FILTER (profit < 0) AS loss_lines,
    sum(profit)::DOUBLE AS net_profit,
    sum(abs(profit))::DOUBLE AS unsigned_profit,
    sum(greatest(-profit, 0))::DOUBLE AS loss_total
FROM typed
WHERE discount IS NOT NULL AND profit IS NOT NULL
GROUP BY ALL
