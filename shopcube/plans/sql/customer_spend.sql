-- Order count and spend for every customer, with or without orders.
SELECT c.id AS customer_id, c.name AS customer_name, c.email,
       CAST(COUNT(o.id) AS BIGINT) AS number_of_orders,
       CAST(SUM(o.total_amount) AS DECIMAL(28, 2)) AS total_spent
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name, c.email
ORDER BY total_spent DESC NULLS FIRST, c.id
