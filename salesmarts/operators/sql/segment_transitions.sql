-- Value-segment moves between the run 30 days before the run date (lines landed before it) and the run date.
WITH a AS (SELECT max(order_date) + 1 AS as_of, max(order_date) + 1 - 30 AS earlier FROM raw_sales),
seen AS (
    SELECT r.* FROM raw_sales r, a
    WHERE DATE '1970-01-01' + CAST(floor(epoch_us(r.extracted_at) / 86400000000) AS INTEGER) < a.earlier
),
prev AS (
    SELECT customer_id,
           CASE WHEN CAST(sum(quantity * price) AS DOUBLE) >= 100 THEN 'High Value'
                WHEN CAST(sum(quantity * price) AS DOUBLE) >= 50 THEN 'Medium Value'
                ELSE 'Low Value' END AS previous_segment
    FROM seen WHERE quantity > 0 GROUP BY customer_id
),
cur AS (
    SELECT customer_id, sum(quantity * price) AS rev,
           CASE WHEN CAST(sum(quantity * price) AS DOUBLE) >= 100 THEN 'High Value'
                WHEN CAST(sum(quantity * price) AS DOUBLE) >= 50 THEN 'Medium Value'
                ELSE 'Low Value' END AS current_segment
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
)
SELECT prev.previous_segment, cur.current_segment, count(*) AS customers,
       CAST(sum(CAST(CAST(cur.rev AS DOUBLE) AS DECIMAL(38, 2))) AS DOUBLE) AS current_revenue
FROM cur LEFT JOIN prev ON cur.customer_id IS NOT DISTINCT FROM prev.customer_id
GROUP BY prev.previous_segment, cur.current_segment
