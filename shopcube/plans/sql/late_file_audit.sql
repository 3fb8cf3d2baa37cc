-- Cube cells where the midnight incremental runs (2025-03-02 to 2025-04-05)
-- end up with a different count than the full cube.
WITH runs AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-04-05', INTERVAL 1 DAY)) AS run_at
), first_landing AS (
    SELECT feed_day, MIN(landed_at) AS first_at FROM baskets GROUP BY feed_day
), seen AS (
    SELECT f.feed_day, MIN(r.run_at) AS seen_at
    FROM first_landing f JOIN runs r ON r.run_at >= f.first_at
    GROUP BY f.feed_day
), taken AS (
    SELECT s.feed_day, s.seen_at FROM seen s
    WHERE s.feed_day > COALESCE((SELECT MAX(e.feed_day) FROM seen e WHERE e.seen_at < s.seen_at), -1)
), counted AS (
    SELECT b.* FROM baskets b JOIN taken t ON b.feed_day = t.feed_day AND b.landed_at <= t.seen_at
), inc_long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM counted)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), full_long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM baskets)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
), inc AS (
    SELECT order_dow, order_hour_of_day, category, SUM(items_count) AS n
    FROM inc_long WHERE items_count > 0 GROUP BY ALL
), full_cube AS (
    SELECT order_dow, order_hour_of_day, category, SUM(items_count) AS n
    FROM full_long WHERE items_count > 0 GROUP BY ALL
)
SELECT CAST(COALESCE(f.order_dow, i.order_dow) AS INTEGER) AS day_of_week,
       CAST(COALESCE(f.order_hour_of_day, i.order_hour_of_day) AS INTEGER) AS hour_of_day,
       COALESCE(f.category, i.category) AS category,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS full_count,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS incremental_count
FROM full_cube f FULL OUTER JOIN inc i
  ON f.order_dow IS NOT DISTINCT FROM i.order_dow
 AND f.order_hour_of_day IS NOT DISTINCT FROM i.order_hour_of_day
 AND f.category = i.category
WHERE COALESCE(f.n, 0) <> COALESCE(i.n, 0)
