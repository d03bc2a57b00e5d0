-- The fields of every uploaded order record, by position.
WITH records AS (
    SELECT
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM csv_lines
    WHERE dataset = 'orders' AND line_no <> 1 AND line_text <> ''
)
SELECT
    fields[1] AS row_id,
    fields[2] AS order_id,
    fields[3] AS order_date,
    fields[4] AS ship_date,
    fields[5] AS ship_mode,
    fields[6] AS customer_id,
    fields[7] AS customer_name,
    fields[8] AS segment,
    fields[9] AS city,
    fields[10] AS state,
    fields[11] AS country,
    fields[12] AS postal_code,
    fields[13] AS market,
    fields[14] AS region,
    fields[15] AS product_id,
    fields[16] AS category,
    fields[17] AS sub_category,
    fields[18] AS product_name,
    fields[19] AS sales,
    fields[20] AS quantity,
    fields[21] AS discount,
    fields[22] AS profit,
    fields[23] AS shipping_cost,
    fields[24] AS order_priority
FROM records
