-- The long basket cells with a positive count.
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
)
SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
       category, CAST(items_count AS INTEGER) AS items_count
FROM long
WHERE items_count > 0
