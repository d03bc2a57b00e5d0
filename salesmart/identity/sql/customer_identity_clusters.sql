-- The least id in each customer's transitive closure over shared names and towns.
WITH RECURSIVE names AS (
    SELECT DISTINCT
        customer_id AS id, city, country, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM staged_lines
    WHERE customer_id <> 'NULL' AND customer_name <> 'NULL' AND city <> 'NULL' AND country <> 'NULL' AND name <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS neighbour FROM names AS a JOIN names AS b USING (name, city, country)
), reachable (customer_id, id) AS (
    SELECT customer_id, customer_id FROM staged_lines WHERE customer_id <> 'NULL'
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN links USING (id)
), masters AS (
    SELECT customer_id, min(id) AS master_id FROM reachable GROUP BY ALL
)
SELECT customer_id, master_id, count(*) OVER members AS cluster_size, sum(sales) OVER members AS cluster_sales
FROM masters
JOIN (SELECT customer_id, coalesce(sum(sales), 0) AS sales FROM staged_lines GROUP BY ALL) USING (customer_id)
WINDOW members AS (PARTITION BY master_id)
