-- Summary of the forecast trained from the stored cube (equal to the full cube here).
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), cube AS (
    SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
           category, CAST(SUM(items_count) AS BIGINT) AS items_count
    FROM long WHERE items_count > 0 GROUP BY ALL
)
SELECT CAST(20 AS INTEGER) AS num_trees, CAST(10 AS INTEGER) AS max_depth,
       CAST(GREATEST(32, (SELECT COUNT(DISTINCT category) FROM cube) + 1) AS INTEGER) AS max_bins,
       CAST(3 AS INTEGER) AS num_features, CAST(42 AS BIGINT) AS seed,
       CAST(COUNT(*) AS BIGINT) AS training_rows,
       CAST(MIN(items_count) AS BIGINT) AS label_min, CAST(MAX(items_count) AS BIGINT) AS label_max
FROM cube WHERE day_of_week IS NOT NULL AND hour_of_day IS NOT NULL
