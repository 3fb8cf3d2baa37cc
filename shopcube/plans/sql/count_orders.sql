-- Number of order rows.
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders FROM shop_orders
