-- Orders and sales per category text as stored.
SELECT product_category, CAST(COUNT(*) AS BIGINT) AS number_of_orders,
       CAST(SUM(total_amount) AS DECIMAL(28, 2)) AS total_sales_amount
FROM shop_orders
GROUP BY product_category
ORDER BY number_of_orders DESC, product_category ASC NULLS LAST
