-- Each delivery takes the status of its latest known update (by time, then
-- update id); deliveries without updates keep theirs.
WITH u AS (
    SELECT DISTINCT * FROM status_updates
    WHERE delivery_id IN (SELECT id FROM shop_deliveries)
), w AS (
    SELECT delivery_id, new_status,
           ROW_NUMBER() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM u
)
SELECT d.id, d.order_id, d.delivery_date,
       CASE WHEN w.delivery_id IS NOT NULL THEN w.new_status ELSE d.status END AS status
FROM shop_deliveries d LEFT JOIN w ON w.delivery_id = d.id AND w.rn = 1
