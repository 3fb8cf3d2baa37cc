-- Categories numbered by their count of cube rows, most first, ties by name.
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), cube AS (
    SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
           category, CAST(SUM(items_count) AS BIGINT) AS items_count
    FROM long WHERE items_count > 0 GROUP BY ALL
)
SELECT category, CAST(COUNT(*) AS BIGINT) AS cube_rows,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category) - 1 AS INTEGER) AS category_index
FROM cube GROUP BY category
