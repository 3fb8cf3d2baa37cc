-- Each product's list price at 2024-07-01 00:00.
WITH RECURSIVE {{warehouse}}
SELECT product_id, price, id AS version_id FROM dim_products
WHERE start_date <= TIMESTAMP '2024-07-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < end_date)
