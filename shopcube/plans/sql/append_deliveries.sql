-- Delivery requests rejected for a null or unknown order; the rest numbered
-- after the largest delivery id.
WITH r AS (
    SELECT line_no,
           CASE WHEN order_id IS NULL THEN 'null_order'
                WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = q.order_id)
                    THEN 'unknown_order'
           END AS reason
    FROM delivery_requests q
)
SELECT line_no,
       CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_deliveries)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
       reason
FROM r
