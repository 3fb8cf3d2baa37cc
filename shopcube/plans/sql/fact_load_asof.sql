-- Orders bound to the versions current when their call was applied.
WITH RECURSIVE {{warehouse}}
SELECT * FROM fact_orders
