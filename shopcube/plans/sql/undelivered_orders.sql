-- Deliveries whose status is set and is not exactly 'Delivered'.
SELECT o.id AS order_id, o.order_date, o.total_amount, o.product_name,
       c.name AS customer_name, d.delivery_date, d.status AS delivery_status
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.id
JOIN shop_deliveries d ON d.order_id = o.id
WHERE d.status IS NOT NULL AND d.status <> 'Delivered'
ORDER BY o.order_date ASC NULLS LAST
