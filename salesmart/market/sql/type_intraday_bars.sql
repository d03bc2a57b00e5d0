-- Every entry with a valid time in every series, typed.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'intraday'
), series AS (
    SELECT response_id, symbol, fetched_at, doc -> '$."Time Series (5min)"' AS entries
    FROM answers
    WHERE json_type(entries) = 'OBJECT'
), texts AS (
    SELECT
        response_id, symbol, fetched_at,
        try_strptime(entry.key, '%Y-%m-%d %H:%M:%S') AS bar_time,
        entry.value ->> 'open' AS open_text,
        entry.value ->> 'high' AS high_text,
        entry.value ->> 'low' AS low_text,
        entry.value ->> 'close' AS close_text,
        entry.value ->> 'volume' AS volume_text
    FROM series, json_each(entries) AS entry
    WHERE regexp_full_match(entry.key, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND bar_time IS NOT NULL
), fetched AS (
    SELECT
        response_id, symbol, bar_time,
        CASE WHEN regexp_full_match(open_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(open_text AS DOUBLE)) THEN try_cast(open_text AS DOUBLE) END AS open_price,
        CASE WHEN regexp_full_match(high_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(high_text AS DOUBLE)) THEN try_cast(high_text AS DOUBLE) END AS high_price,
        CASE WHEN regexp_full_match(low_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(low_text AS DOUBLE)) THEN try_cast(low_text AS DOUBLE) END AS low_price,
        CASE WHEN regexp_full_match(close_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(close_text AS DOUBLE)) THEN try_cast(close_text AS DOUBLE) END AS close_price,
        try_cast(regexp_extract(volume_text, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS volume,
        fetched_at
    FROM texts
)
SELECT * EXCLUDE (fetched_at) FROM fetched
