-- Places at four depths, each divided by the sum over it and its siblings.
WITH places AS (
    SELECT
        (4 - bit_count(grouping(market, country, state, city)))::INTEGER AS depth, market, country, state, city,
        count(*) AS line_count, coalesce(sum(sales), 0) AS sales, coalesce(sum(shipping_cost), 0) AS shipping_cost
    FROM staged_lines
    GROUP BY market, ROLLUP (country, state, city)
)
SELECT *, sales / nullif(sum(sales) OVER siblings, 0) AS parent_share
FROM places
WINDOW siblings AS (PARTITION BY depth, [market, country, state][1:depth - 1])
