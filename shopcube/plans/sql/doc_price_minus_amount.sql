-- Double total of price minus amount; no row without documents.
WITH RECURSIVE {{warehouse}}
SELECT SUM(product_price - amount) AS total_price_minus_amount
FROM order_documents HAVING COUNT(*) > 0
