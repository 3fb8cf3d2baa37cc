-- The category with the largest sales (a null total first), with the exact
-- mean amount rounded half away from zero to six places.
WITH g AS (
    SELECT product_category,
           COUNT(*) AS n,
           SUM(total_amount) AS total,
           COUNT(total_amount) AS amounts,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS cents
    FROM shop_orders
    GROUP BY product_category
)
SELECT product_category,
       CAST(n AS BIGINT) AS number_of_orders,
       CAST(total AS DECIMAL(28, 2)) AS total_sales_amount,
       CASE WHEN amounts = 0 THEN NULL ELSE
           CAST(sign(cents) * ((abs(cents) * 20000 + amounts) // (2 * amounts)) AS DECIMAL(38, 0))
           / 1000000 END::DECIMAL(22, 6) AS average_order_value
FROM g
ORDER BY total DESC NULLS FIRST, product_category ASC NULLS LAST
LIMIT 1
