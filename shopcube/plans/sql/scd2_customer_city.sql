-- Customer versions from adds and city changes, replayed call by call.
WITH RECURSIVE {{warehouse}}
SELECT id, customer_id, name, email, city, start_date, end_date, end_date IS NULL AS is_current
FROM dim_customers
