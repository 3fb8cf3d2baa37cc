-- Per day folder: rows, exact repeats, late rows, null keys, null and
-- negative cells, and the positive items the cube would count.
WITH numbered AS (
    SELECT ROW_NUMBER() OVER () AS rid, * FROM baskets
), wide AS (
    SELECT * EXCLUDE (order_id, order_dow, order_hour_of_day, days_since_prior_order, file_name, landed_at)
    FROM numbered
), long AS (
    FROM wide UNPIVOT INCLUDE NULLS (items_count FOR category IN (COLUMNS(* EXCLUDE (rid, feed_day))))
), cells AS (
    SELECT feed_day,
           COUNT(*) FILTER (WHERE items_count IS NULL) AS null_cells,
           COUNT(*) FILTER (WHERE items_count < 0) AS negative_cells,
           SUM(CASE WHEN items_count > 0 THEN items_count ELSE 0 END) AS items
    FROM long GROUP BY feed_day
), per_row AS (
    SELECT feed_day, COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE landed_at > first_landed + INTERVAL 1 DAY) AS late_rows,
           COUNT(*) FILTER (WHERE order_dow IS NULL OR order_hour_of_day IS NULL) AS null_keys
    FROM (SELECT *, MIN(landed_at) OVER (PARTITION BY feed_day) AS first_landed FROM baskets)
    GROUP BY feed_day
), repeats AS (
    SELECT feed_day, SUM(n - 1) AS repeated_rows
    FROM (SELECT *, COUNT(*) AS n FROM baskets GROUP BY ALL)
    GROUP BY feed_day
)
SELECT CAST(p.feed_day AS INTEGER) AS feed_day, CAST(p.n_rows AS BIGINT) AS rows,
       CAST(r.repeated_rows AS BIGINT) AS repeated_rows, CAST(p.late_rows AS BIGINT) AS late_rows,
       CAST(p.null_keys AS BIGINT) AS null_keys, CAST(c.null_cells AS BIGINT) AS null_cells,
       CAST(c.negative_cells AS BIGINT) AS negative_cells, CAST(c.items AS BIGINT) AS items
FROM per_row p JOIN cells c USING (feed_day) JOIN repeats r USING (feed_day)
