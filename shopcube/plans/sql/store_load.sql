-- Accepted and rejected row counts when the store extracts are loaded
-- parents first with key and reference rules.
WITH c_ok AS (
    SELECT id FROM shop_customers
    WHERE id IS NOT NULL AND id IN (SELECT id FROM shop_customers GROUP BY id HAVING COUNT(*) = 1)
), o_ok AS (
    SELECT id FROM shop_orders o
    WHERE id IS NOT NULL AND id IN (SELECT id FROM shop_orders GROUP BY id HAVING COUNT(*) = 1)
      AND customer_id IN (SELECT id FROM c_ok)
), d_ok AS (
    SELECT id FROM shop_deliveries d
    WHERE id IS NOT NULL AND id IN (SELECT id FROM shop_deliveries GROUP BY id HAVING COUNT(*) = 1)
      AND order_id IN (SELECT id FROM o_ok)
)
SELECT 'shop_customers' AS table_name, CAST((SELECT COUNT(*) FROM c_ok) AS BIGINT) AS loaded,
       CAST((SELECT COUNT(*) FROM shop_customers) - (SELECT COUNT(*) FROM c_ok) AS BIGINT) AS rejected
UNION ALL
SELECT 'shop_orders', (SELECT COUNT(*) FROM o_ok),
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM o_ok)
UNION ALL
SELECT 'shop_deliveries', (SELECT COUNT(*) FROM d_ok),
       (SELECT COUNT(*) FROM shop_deliveries) - (SELECT COUNT(*) FROM d_ok)
