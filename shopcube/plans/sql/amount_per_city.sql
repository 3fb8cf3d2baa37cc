-- Order amount per city of the bound customer version.
WITH RECURSIVE {{warehouse}}
SELECT customer_city AS city, CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_amount
FROM orders_summary GROUP BY customer_city
ORDER BY total_amount DESC, city ASC NULLS LAST
