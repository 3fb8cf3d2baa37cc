-- Distinct cities ordered from per customer, a null city counting once.
WITH RECURSIVE {{warehouse}}
SELECT customer_id, CAST(COUNT(DISTINCT COALESCE(customer_city, chr(0) || 'null')) AS BIGINT) AS city_count
FROM order_documents GROUP BY customer_id ORDER BY customer_id
