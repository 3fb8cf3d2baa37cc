-- First versions opened by valid add_product calls, first add per key.
WITH calls AS (
    SELECT DISTINCT ON (seq) * FROM warehouse_log ORDER BY seq
), valid AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY logged_at, seq) AS n
    FROM calls
    WHERE kind = 'add_product' AND product_id IS NOT NULL AND name IS NOT NULL
      AND price IS NOT NULL AND length(product_id) <= 20 AND length(name) <= 100
      AND COALESCE(length(category), 0) <= 100
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY logged_at, seq) AS BIGINT) AS id, product_id, name,
       category, price, logged_at AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, TRUE AS is_current
FROM valid WHERE n = 1
