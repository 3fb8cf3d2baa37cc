-- Product versions from adds and price changes, replayed call by call.
WITH RECURSIVE {{warehouse}}
SELECT id, product_id, name, category, price, start_date, end_date, end_date IS NULL AS is_current
FROM dim_products
