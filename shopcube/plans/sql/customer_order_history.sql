-- Customer C1's orders with the city and list price bound to each.
WITH RECURSIVE {{warehouse}}
SELECT order_id, order_date, customer_city, product_name, product_price, amount
FROM orders_summary WHERE customer_id = 'C1' ORDER BY order_date, order_id
