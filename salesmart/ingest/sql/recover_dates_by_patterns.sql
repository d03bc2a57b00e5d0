-- Both dates of every export line under each of the three patterns.
WITH tried AS (
    SELECT
        row_id, order_id,
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_dashed,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_slashed,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(order_date AS DATE) END AS order_iso,
        CASE WHEN regexp_full_match(ship_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(ship_date, '%d-%m-%Y')::DATE END AS ship_dashed,
        CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_slashed,
        CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(ship_date AS DATE) END AS ship_iso
    FROM order_export
)
SELECT
    row_id, order_id,
    coalesce(order_dashed, order_slashed, order_iso) AS order_date,
    CASE
        WHEN order_dashed IS NOT NULL THEN 'd-M-yyyy'
        WHEN order_slashed IS NOT NULL THEN 'd/M/yyyy'
        WHEN order_iso IS NOT NULL THEN 'yyyy-MM-dd'
    END AS order_pattern,
    coalesce(ship_dashed, ship_slashed, ship_iso) AS ship_date,
    CASE
        WHEN ship_dashed IS NOT NULL THEN 'd-M-yyyy'
        WHEN ship_slashed IS NOT NULL THEN 'd/M/yyyy'
        WHEN ship_iso IS NOT NULL THEN 'yyyy-MM-dd'
    END AS ship_pattern,
    coalesce(order_slashed, order_iso, ship_dashed, ship_iso) IS NOT NULL AS is_recovered
FROM tried
