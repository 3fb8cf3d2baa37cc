-- Order requests rejected for a null or unknown customer; the rest numbered
-- after the largest order id.
WITH r AS (
    SELECT line_no,
           CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = q.customer_id)
                    THEN 'unknown_customer'
           END AS reason
    FROM order_requests q
)
SELECT line_no,
       CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_orders)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
       reason
FROM r
