-- Orders of the customers named exactly 'Corvid Logistics Ltd'.
SELECT o.id AS order_id, o.order_date, o.total_amount, o.product_id, o.product_category,
       o.product_name, c.name AS customer_name, c.email
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.id
WHERE c.name = 'Corvid Logistics Ltd'
ORDER BY o.order_date ASC NULLS LAST, o.id
