-- Accepted reviews: rating 1..5 or null, known customer and product when given.
WITH r AS (
    SELECT v.*,
           CASE WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 'rating_out_of_range'
                WHEN customer_id IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = v.customer_id)
                    THEN 'unknown_customer'
                WHEN product_id IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = v.product_id)
                    THEN 'unknown_product'
           END AS reason
    FROM review_rows v
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS review_id,
       line_no, customer_id, product_id, rating, comment, review_date
FROM r WHERE reason IS NULL
