-- The distinct typed addresses.
-- Leaves out: location_id
SELECT DISTINCT
    city, state, country,
    try_cast(regexp_extract(postal_code, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS postal_code,
    market, region
FROM staged_lines
