-- Positive basket cells summed per weekday, hour and category, computed
-- from the long form (one row per basket row and category column).
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
)
SELECT CAST(order_dow AS INTEGER) AS day_of_week,
       CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
       category,
       CAST(SUM(items_count) AS BIGINT) AS items_count
FROM long
WHERE items_count > 0
GROUP BY ALL
