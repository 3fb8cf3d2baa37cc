-- Signups rejected when their email is taken by a customer or by an earlier
-- surviving signup; the rest numbered after the largest customer id.
WITH s AS (
    SELECT s.line_no, s.email,
           EXISTS (SELECT 1 FROM shop_customers c WHERE c.email = s.email) AS taken
    FROM signups s
), f AS (
    SELECT *, MIN(CASE WHEN NOT taken AND email IS NOT NULL THEN line_no END)
                  OVER (PARTITION BY email) AS first_line
    FROM s
), r AS (
    SELECT line_no,
           CASE WHEN taken THEN 'duplicate_key'
                WHEN first_line IS NOT NULL AND line_no > first_line THEN 'duplicate_in_batch'
           END AS reason
    FROM f
)
SELECT line_no,
       CASE WHEN reason IS NULL THEN CAST((SELECT COALESCE(MAX(id), 0) FROM shop_customers)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY line_no) AS BIGINT) END AS new_id,
       reason
FROM r
