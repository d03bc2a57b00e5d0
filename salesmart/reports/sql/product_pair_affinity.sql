-- Every two products of every order, counted by brute force.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM staged_lines WHERE order_id <> 'NULL' AND product_id <> 'NULL'
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders FROM baskets
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.product_orders AS orders_a, b.product_orders AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM entries AS a
JOIN entries AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
