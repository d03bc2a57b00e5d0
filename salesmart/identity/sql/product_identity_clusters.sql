-- The least id in each product's transitive closure over shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id AS id, regexp_replace(trim(lower(product_name), ' '), ' +', ' ', 'g') AS name
    FROM staged_lines
    WHERE product_id <> 'NULL' AND product_name <> 'NULL' AND name <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS neighbour FROM names AS a JOIN names AS b USING (name)
), reachable (product_id, id) AS (
    SELECT product_id, product_id FROM staged_lines WHERE product_id <> 'NULL'
    UNION
    SELECT product_id, neighbour FROM reachable JOIN links USING (id)
), masters AS (
    SELECT product_id, min(id) AS master_id FROM reachable GROUP BY ALL
)
SELECT product_id, master_id, count(*) OVER (PARTITION BY master_id) AS cluster_size FROM masters
