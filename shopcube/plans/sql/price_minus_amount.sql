-- Total of bound list price minus amount paid.
WITH RECURSIVE {{warehouse}}
SELECT CAST(SUM(product_price - amount) AS DECIMAL(21, 2)) AS total_price_minus_amount
FROM orders_summary
