-- Facts with their bound customer and product versions.
WITH RECURSIVE {{warehouse}}
SELECT * FROM orders_summary ORDER BY order_date, order_id
