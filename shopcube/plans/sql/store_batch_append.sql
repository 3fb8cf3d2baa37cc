-- Outcome of every batch row when signups, then order requests, then
-- delivery requests are appended, each checked against the rows accepted
-- before it.
WITH cs AS (
    SELECT s.line_no, s.email,
           EXISTS (SELECT 1 FROM shop_customers c WHERE c.email = s.email) AS taken
    FROM signups s
), cf AS (
    SELECT *, MIN(CASE WHEN NOT taken AND email IS NOT NULL THEN line_no END)
                  OVER (PARTITION BY email) AS first_line
    FROM cs
), cr AS (
    SELECT line_no,
           CASE WHEN taken THEN 'duplicate_key'
                WHEN first_line IS NOT NULL AND line_no > first_line THEN 'duplicate_in_batch'
           END AS reason
    FROM cf
), c_out AS (
    SELECT line_no,
           CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_customers)
                + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
           reason
    FROM cr
), all_customers AS (
    SELECT id FROM shop_customers UNION ALL SELECT new_id FROM c_out WHERE new_id IS NOT NULL
), orr AS (
    SELECT line_no,
           CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN NOT EXISTS (SELECT 1 FROM all_customers c WHERE c.id = q.customer_id)
                    THEN 'unknown_customer'
           END AS reason
    FROM order_requests q
), o_out AS (
    SELECT line_no,
           CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_orders)
                + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
           reason
    FROM orr
), all_orders AS (
    SELECT id FROM shop_orders UNION ALL SELECT new_id FROM o_out WHERE new_id IS NOT NULL
), dr AS (
    SELECT line_no,
           CASE WHEN order_id IS NULL THEN 'null_order'
                WHEN NOT EXISTS (SELECT 1 FROM all_orders o WHERE o.id = q.order_id)
                    THEN 'unknown_order'
           END AS reason
    FROM delivery_requests q
), d_out AS (
    SELECT line_no,
           CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_deliveries)
                + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
           reason
    FROM dr
)
SELECT 'signups' AS batch, line_no, new_id, reason FROM c_out
UNION ALL SELECT 'order_requests', line_no, new_id, reason FROM o_out
UNION ALL SELECT 'delivery_requests', line_no, new_id, reason FROM d_out
