-- Every listed symbol with the columns that exceed 15 characters.
SELECT symbol, company_name, sector, overlong = '' AS is_loaded, nullif(overlong, '') AS too_wide
FROM (
    SELECT *, concat_ws(
        ',',
        CASE WHEN length(symbol) > 15 THEN 'symbol' END,
        CASE WHEN length(company_name) > 15 THEN 'company_name' END,
        CASE WHEN length(sector) > 15 THEN 'sector' END
    ) AS overlong
    FROM symbol_list
)
