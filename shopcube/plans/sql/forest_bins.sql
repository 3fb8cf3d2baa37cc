-- Distinct cube categories and the bin count max(32, categories + 1).
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), cube AS (
    SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
           category, CAST(SUM(items_count) AS BIGINT) AS items_count
    FROM long WHERE items_count > 0 GROUP BY ALL
)
SELECT CAST(COUNT(DISTINCT category) AS BIGINT) AS categories,
       CAST(GREATEST(32, COUNT(DISTINCT category) + 1) AS INTEGER) AS max_bins
FROM cube
