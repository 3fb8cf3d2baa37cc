-- Training rows: label and the (weekday, hour, category index) features.
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), cube AS (
    SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
           category, CAST(SUM(items_count) AS BIGINT) AS items_count
    FROM long WHERE items_count > 0 GROUP BY ALL
), idx AS (
    SELECT category, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category) - 1 AS category_index
    FROM cube GROUP BY category
)
SELECT c.day_of_week, c.hour_of_day, c.category, CAST(c.items_count AS DOUBLE) AS label,
       [CAST(c.day_of_week AS DOUBLE), CAST(c.hour_of_day AS DOUBLE), CAST(i.category_index AS DOUBLE)] AS features
FROM cube c JOIN idx i USING (category)
WHERE c.day_of_week IS NOT NULL AND c.hour_of_day IS NOT NULL
