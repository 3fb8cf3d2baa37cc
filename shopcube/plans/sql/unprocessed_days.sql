-- Day folders above mark 5 with a row landed by 2025-03-15.
SELECT DISTINCT CAST(feed_day AS INTEGER) AS day
FROM baskets
WHERE landed_at <= TIMESTAMP '2025-03-15 00:00:00' AND feed_day > 5
