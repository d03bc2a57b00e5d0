-- Each order month's lines from before and after the start of the batch.
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (landed_at < '2024-12-01') AS lines_before,
    count(*) FILTER (landed_at >= '2024-12-01') AS lines_added,
    coalesce(sum(sales), 0) AS sales,
    lines_added > 0 AS was_rewritten
FROM staged_lines
GROUP BY order_month
