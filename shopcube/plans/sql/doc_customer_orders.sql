-- Customer C1's order documents.
WITH RECURSIVE {{warehouse}}
SELECT order_id, order_date, customer_city, product_name, product_price, amount
FROM order_documents WHERE customer_id = 'C1' ORDER BY order_date, order_id
