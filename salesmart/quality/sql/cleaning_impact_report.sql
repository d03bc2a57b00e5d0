-- The first cleaning rule that each export value meets, counted.
WITH cells AS (
    FROM order_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cell, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(cell, '%d-%m-%Y')::DATE END AS dashed_date,
        CASE WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cell, '%d/%m/%Y')::DATE END AS slashed_date,
        try_cast(regexp_extract(cell, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS whole,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells
), hits AS (
    SELECT column_name, CASE
        WHEN cell IS NULL OR ltrim(cell, ' ') = '' THEN 'blank'
        WHEN column_name = 'order_date' AND dashed_date IS NULL THEN 'bad_date'
        WHEN column_name = 'ship_date' AND slashed_date IS NULL THEN 'bad_date'
        WHEN column_name = 'row_id' AND whole IS NULL THEN 'bad_number'
        WHEN column_name = 'quantity' AND try_cast(whole AS INTEGER) IS NULL THEN 'bad_number'
        WHEN column_name IN ('sales', 'discount', 'profit', 'shipping_cost') AND number IS NULL THEN 'bad_number'
        WHEN column_name IN ('row_id', 'quantity') AND regexp_matches(cell, '\.\d*[1-9]') THEN 'fraction_cut'
        WHEN column_name = 'sales' AND number < 0 THEN 'raised_to_zero'
        WHEN column_name = 'profit' AND number < 0 THEN 'sign_lost'
    END AS rule_name
    FROM parsed
)
SELECT column_name, rule_name, count(*) AS value_count, count(*) / (SELECT count(*) FROM order_export) AS row_share
FROM hits
WHERE rule_name IS NOT NULL
GROUP BY column_name, rule_name
