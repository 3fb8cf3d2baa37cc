-- First versions opened by valid add_customer calls, first add per key.
WITH calls AS (
    SELECT DISTINCT ON (seq) * FROM warehouse_log ORDER BY seq
), valid AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY logged_at, seq) AS n
    FROM calls
    WHERE kind = 'add_customer' AND customer_id IS NOT NULL AND name IS NOT NULL
      AND length(customer_id) <= 20 AND length(name) <= 100
      AND COALESCE(length(email), 0) <= 100 AND COALESCE(length(city), 0) <= 100
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY logged_at, seq) AS BIGINT) AS id, customer_id, name, email,
       city, logged_at AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, TRUE AS is_current
FROM valid WHERE n = 1
