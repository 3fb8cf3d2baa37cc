-- Customers with at least two orders.
SELECT c.id AS customer_id, c.name AS customer_name, c.email, c.phone,
       CAST(COUNT(*) AS BIGINT) AS number_of_orders,
       CAST(SUM(o.total_amount) AS DECIMAL(28, 2)) AS total_spent
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name, c.email, c.phone
HAVING COUNT(*) >= 2
ORDER BY number_of_orders DESC, total_spent DESC NULLS FIRST, c.id
