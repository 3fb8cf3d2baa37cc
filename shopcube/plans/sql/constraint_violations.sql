-- Store rows breaking a key, not-null or reference rule, one row per rule.
SELECT 'shop_customers' AS table_name, id AS row_id, 'duplicate_id' AS rule FROM shop_customers
WHERE id IN (SELECT id FROM shop_customers GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'shop_orders', id, 'duplicate_id' FROM shop_orders
WHERE id IN (SELECT id FROM shop_orders GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'shop_deliveries', id, 'duplicate_id' FROM shop_deliveries
WHERE id IN (SELECT id FROM shop_deliveries GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'shop_orders', id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END
FROM shop_orders o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'shop_deliveries', id,
       CASE WHEN order_id IS NULL THEN 'null_order' ELSE 'unknown_order' END
FROM shop_deliveries d
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = d.order_id)
