-- Accepted cart rows with defaults filled (quantity 1, time 2025-01-01).
WITH r AS (
    SELECT a.*,
           CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = a.customer_id)
                    THEN 'unknown_customer'
                WHEN product_id IS NULL THEN 'null_product'
                WHEN NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = a.product_id)
                    THEN 'unknown_product'
           END AS reason
    FROM cart_adds a
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS cart_item_id,
       line_no, customer_id, product_id,
       CAST(COALESCE(quantity, 1) AS INTEGER) AS quantity,
       COALESCE(added_at, TIMESTAMP '2025-01-01 00:00:00') AS added_at
FROM r WHERE reason IS NULL
