-- Each customer's city at 2024-07-01 00:00.
WITH RECURSIVE {{warehouse}}
SELECT customer_id, city, id AS version_id FROM dim_customers
WHERE start_date <= TIMESTAMP '2024-07-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < end_date)
