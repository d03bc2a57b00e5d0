-- The two fields of every uploaded roster record.
WITH records AS (
    SELECT
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM csv_lines
    WHERE dataset = 'lecturers' AND line_no <> 1 AND regexp_matches(line_text, '\S')
)
SELECT nullif(fields[1], '') AS lecturer_id, nullif(fields[2], '') AS lecturer_name
FROM records
