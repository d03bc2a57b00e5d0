-- Each group's month set against its other months.
WITH months AS (
    SELECT market, category, date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(sales), 0) AS sales
    FROM staged_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.market, this.category, this.order_month, this.sales,
    sum(other.sales) FILTER (date_diff('month', other.order_month, this.order_month) = 1) AS prior_month_sales,
    sum(other.sales) FILTER (date_diff('month', other.order_month, this.order_month) = 12) AS prior_year_sales,
    this.sales / nullif(prior_year_sales, 0) AS year_ratio,
    sum(other.sales) FILTER (year(other.order_month) = year(this.order_month)) AS year_to_date_sales
FROM months AS this
JOIN months AS other
    ON this.market IS NOT DISTINCT FROM other.market
    AND this.category IS NOT DISTINCT FROM other.category
    AND other.order_month <= this.order_month
GROUP BY this.market, this.category, this.order_month, this.sales
