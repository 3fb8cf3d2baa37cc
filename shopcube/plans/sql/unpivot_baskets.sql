-- Every basket cell as a long row, null, zero and negative counts included.
WITH wide AS (
    SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets
), long AS (
    FROM wide UNPIVOT INCLUDE NULLS (items_count FOR category IN (COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))))
)
SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
       category, CAST(items_count AS INTEGER) AS items_count
FROM long
