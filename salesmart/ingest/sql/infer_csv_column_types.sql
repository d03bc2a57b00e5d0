-- The first type that fits all values under each header field of each file.
WITH records AS (
    SELECT
        file_id, line_no,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS record,
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM csv_lines
), cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM records
    WHERE record <> ''
), headers AS (
    SELECT file_id, column_no, cell AS column_name FROM cells WHERE line_no = 1
), filled AS (
    SELECT file_id, column_no, cell, regexp_full_match(cell, '[+-]?\d+') AS is_integer
    FROM cells
    WHERE line_no <> 1 AND cell <> ''
)
SELECT
    file_id, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(is_integer AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM headers
LEFT JOIN filled USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
