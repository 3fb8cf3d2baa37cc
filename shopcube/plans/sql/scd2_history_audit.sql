-- Versions, open versions and gaps per business key.
WITH RECURSIVE {{warehouse}}
, audited AS (
    SELECT 'customer' AS entity, customer_id AS business_key, end_date,
           LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, id) AS next_start
    FROM dim_customers
    UNION ALL
    SELECT 'product', product_id, end_date,
           LEAD(start_date) OVER (PARTITION BY product_id ORDER BY start_date, id)
    FROM dim_products
)
SELECT entity, business_key, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS current_versions,
       CAST(COUNT(*) FILTER (WHERE next_start IS NOT NULL
                              AND (end_date IS NULL OR end_date <> next_start)) AS BIGINT) AS gaps
FROM audited GROUP BY entity, business_key
