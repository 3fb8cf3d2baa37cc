-- Distinct non-null cities over each customer's versions.
WITH RECURSIVE {{warehouse}}
SELECT customer_id, CAST(COUNT(DISTINCT city) AS BIGINT) AS city_count
FROM dim_customers GROUP BY customer_id ORDER BY customer_id
