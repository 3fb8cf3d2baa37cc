-- Rows per weekday folder; null weekdays share one folder.
SELECT CAST(order_dow AS INTEGER) AS day, CAST(COUNT(*) AS BIGINT) AS rows
FROM baskets GROUP BY order_dow
