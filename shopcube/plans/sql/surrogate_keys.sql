-- Signup ids continue after the largest customer id, in line_no order.
SELECT line_no,
       CAST((SELECT COALESCE(MAX(id), 0) FROM shop_customers)
            + ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS new_id
FROM signups
