-- The cube after incremental runs at every midnight from 2025-03-02 to
-- 2025-04-05: a folder is taken by the first run that sees it unless an
-- equal or higher folder was seen earlier, counting its rows landed by then.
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
), long AS (
    UNPIVOT (SELECT * EXCLUDE (order_id, days_since_prior_order, feed_day, file_name, landed_at) FROM counted)
    ON COLUMNS(* EXCLUDE (order_dow, order_hour_of_day))
    INTO NAME category VALUE items_count
)
SELECT CAST(order_dow AS INTEGER) AS day_of_week, CAST(order_hour_of_day AS INTEGER) AS hour_of_day,
       category, CAST(SUM(items_count) AS BIGINT) AS items_count
FROM long WHERE items_count > 0
GROUP BY ALL
