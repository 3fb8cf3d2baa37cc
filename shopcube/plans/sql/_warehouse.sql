calls AS (
    SELECT DISTINCT ON (seq) * FROM warehouse_log ORDER BY seq
),
cust_calls AS (
    SELECT customer_id AS k, kind, seq, logged_at, name, email, city,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY logged_at, seq) AS rn
    FROM calls WHERE kind IN ('add_customer', 'update_city') AND customer_id IS NOT NULL
),
cust_state(k, rn, seq, has_cur, cur_start, cur_city, cur_name, cur_email, outcome) AS (
    SELECT DISTINCT k, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), FALSE, CAST(NULL AS TIMESTAMP),
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM cust_calls
    UNION ALL
    SELECT k, rn, seq,
           has_cur OR outcome = 'opens',
           CASE WHEN outcome = 'opens' THEN logged_at ELSE cur_start END,
           CASE WHEN outcome = 'opens' THEN city ELSE cur_city END,
           CASE WHEN outcome = 'opens' AND kind = 'add_customer' THEN name ELSE cur_name END,
           CASE WHEN outcome = 'opens' AND kind = 'add_customer' THEN email ELSE cur_email END,
           outcome
    FROM (
        SELECT c.*, s.has_cur, s.cur_start, s.cur_city, s.cur_name, s.cur_email,
               CASE
                   WHEN c.kind = 'add_customer' AND (c.name IS NULL OR length(c.k) > 20
                        OR length(c.name) > 100 OR length(c.email) > 100 OR length(c.city) > 100)
                       THEN 'invalid'
                   WHEN c.kind = 'add_customer' AND s.has_cur THEN 'key_exists'
                   WHEN c.kind = 'add_customer' THEN 'opens'
                   WHEN NOT s.has_cur THEN 'unknown_key'
                   WHEN length(c.city) > 100 THEN 'invalid'
                   WHEN c.city IS NOT DISTINCT FROM s.cur_city THEN 'noop'
                   WHEN c.logged_at <= s.cur_start THEN 'not_later'
                   ELSE 'opens'
               END AS outcome
        FROM cust_state s JOIN cust_calls c ON c.k = s.k AND c.rn = s.rn + 1
    )
),
cust_opened AS (
    SELECT s.k, s.seq, c.logged_at, s.cur_name AS name, s.cur_email AS email, s.cur_city AS city
    FROM cust_state s JOIN cust_calls c ON c.k = s.k AND c.rn = s.rn
    WHERE s.outcome = 'opens'
),
dim_customers AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY logged_at, seq) AS BIGINT) AS id,
           k AS customer_id, name, email, city, logged_at AS start_date,
           LEAD(logged_at) OVER (PARTITION BY k ORDER BY logged_at, seq) AS end_date, seq
    FROM cust_opened
),
prod_calls AS (
    SELECT product_id AS k, kind, seq, logged_at, name, category, price,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY logged_at, seq) AS rn
    FROM calls WHERE kind IN ('add_product', 'update_price') AND product_id IS NOT NULL
),
prod_state(k, rn, seq, has_cur, cur_start, cur_price, cur_name, cur_category, outcome) AS (
    SELECT DISTINCT k, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), FALSE, CAST(NULL AS TIMESTAMP),
           CAST(NULL AS DECIMAL(10, 2)), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           CAST(NULL AS VARCHAR)
    FROM prod_calls
    UNION ALL
    SELECT k, rn, seq,
           has_cur OR outcome = 'opens',
           CASE WHEN outcome = 'opens' THEN logged_at ELSE cur_start END,
           CASE WHEN outcome = 'opens' THEN price ELSE cur_price END,
           CASE WHEN outcome = 'opens' AND kind = 'add_product' THEN name ELSE cur_name END,
           CASE WHEN outcome = 'opens' AND kind = 'add_product' THEN category ELSE cur_category END,
           outcome
    FROM (
        SELECT c.*, s.has_cur, s.cur_start, s.cur_price, s.cur_name, s.cur_category,
               CASE
                   WHEN c.kind = 'add_product' AND (c.name IS NULL OR c.price IS NULL
                        OR length(c.k) > 20 OR length(c.name) > 100 OR length(c.category) > 100)
                       THEN 'invalid'
                   WHEN c.kind = 'add_product' AND s.has_cur THEN 'key_exists'
                   WHEN c.kind = 'add_product' THEN 'opens'
                   WHEN NOT s.has_cur THEN 'unknown_key'
                   WHEN c.price IS NULL THEN 'invalid'
                   WHEN c.price = s.cur_price THEN 'noop'
                   WHEN c.logged_at <= s.cur_start THEN 'not_later'
                   ELSE 'opens'
               END AS outcome
        FROM prod_state s JOIN prod_calls c ON c.k = s.k AND c.rn = s.rn + 1
    )
),
prod_opened AS (
    SELECT s.k, s.seq, c.logged_at, s.cur_name AS name, s.cur_category AS category,
           s.cur_price AS price
    FROM prod_state s JOIN prod_calls c ON c.k = s.k AND c.rn = s.rn
    WHERE s.outcome = 'opens'
),
dim_products AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY logged_at, seq) AS BIGINT) AS id,
           k AS product_id, name, category, price, logged_at AS start_date,
           LEAD(logged_at) OVER (PARTITION BY k ORDER BY logged_at, seq) AS end_date, seq
    FROM prod_opened
),
order_calls AS (
    SELECT o.*,
           (SELECT v.id FROM dim_products v
             WHERE v.product_id = o.product_id
               AND (v.start_date < o.logged_at OR (v.start_date = o.logged_at AND v.seq < o.seq))
             ORDER BY v.start_date DESC, v.seq DESC LIMIT 1) AS product_dim_id,
           (SELECT v.id FROM dim_customers v
             WHERE v.customer_id = o.customer_id
               AND (v.start_date < o.logged_at OR (v.start_date = o.logged_at AND v.seq < o.seq))
             ORDER BY v.start_date DESC, v.seq DESC LIMIT 1) AS customer_dim_id
    FROM calls o WHERE o.kind = 'add_order'
),
order_checked AS (
    SELECT *, CASE WHEN product_dim_id IS NULL THEN 'missing_product'
                   WHEN customer_dim_id IS NULL THEN 'missing_customer'
                   WHEN order_id IS NULL OR length(order_id) > 20 THEN 'invalid'
                   WHEN amount IS NULL THEN 'null_amount' END AS pre_reason
    FROM order_calls
),
order_judged AS (
    SELECT *, COALESCE(pre_reason, CASE WHEN ROW_NUMBER() OVER (
                  PARTITION BY order_id, pre_reason IS NULL ORDER BY logged_at, seq) > 1
              THEN 'duplicate_order' END) AS reason
    FROM order_checked
),
fact_orders AS (
    SELECT order_id, product_dim_id, customer_dim_id,
           COALESCE(order_date, logged_at) AS order_date, amount
    FROM order_judged WHERE reason IS NULL
),
rejected_calls AS (
    SELECT c.seq, c.kind, s.outcome AS reason FROM cust_state s JOIN cust_calls c USING (k, rn)
    WHERE s.outcome IN ('invalid', 'key_exists', 'unknown_key', 'not_later')
    UNION ALL
    SELECT c.seq, c.kind, s.outcome FROM prod_state s JOIN prod_calls c USING (k, rn)
    WHERE s.outcome IN ('invalid', 'key_exists', 'unknown_key', 'not_later')
    UNION ALL
    SELECT seq, kind, CASE WHEN kind LIKE 'add_%' THEN 'invalid' ELSE 'unknown_key' END FROM calls
    WHERE kind IN ('add_customer', 'update_city') AND customer_id IS NULL
       OR kind IN ('add_product', 'update_price') AND product_id IS NULL
    UNION ALL
    SELECT seq, kind, reason FROM order_judged WHERE reason IS NOT NULL
),
orders_summary AS (
    SELECT f.order_id, f.order_date, c.customer_id, c.name AS customer_name,
           c.city AS customer_city, p.product_id, p.name AS product_name,
           p.price AS product_price, f.amount
    FROM fact_orders f
    JOIN dim_customers c ON c.id = f.customer_dim_id
    JOIN dim_products p ON p.id = f.product_dim_id
),
order_documents AS (
    SELECT order_id, order_date, customer_id, customer_name, customer_city, product_id,
           product_name, CAST(product_price AS DOUBLE) AS product_price,
           CAST(amount AS DOUBLE) AS amount
    FROM orders_summary
)
