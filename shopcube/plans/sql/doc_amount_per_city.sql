-- Double order amount per customer city over the documents.
WITH RECURSIVE {{warehouse}}
SELECT customer_city AS city, SUM(amount) AS total_amount
FROM order_documents GROUP BY customer_city ORDER BY total_amount DESC
