-- Deliveries still open after the latest update per delivery is applied.
WITH u AS (
    SELECT DISTINCT * FROM status_updates
    WHERE delivery_id IN (SELECT id FROM shop_deliveries)
), w AS (
    SELECT delivery_id, new_status,
           ROW_NUMBER() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM u
), d AS (
    SELECT d.id, d.order_id, d.delivery_date,
           CASE WHEN w.delivery_id IS NOT NULL THEN w.new_status ELSE d.status END AS status
    FROM shop_deliveries d LEFT JOIN w ON w.delivery_id = d.id AND w.rn = 1
)
SELECT o.id AS order_id, o.order_date, o.total_amount, o.product_name,
       c.name AS customer_name, d.delivery_date, d.status AS delivery_status
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.id
JOIN d ON d.order_id = o.id
WHERE d.status IS NOT NULL AND d.status <> 'Delivered'
ORDER BY o.order_date ASC NULLS LAST
