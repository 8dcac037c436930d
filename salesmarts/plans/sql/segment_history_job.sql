WITH runs AS (
    SELECT CAST(d AS DATE) AS run_date FROM generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2027-01-01', INTERVAL 3 MONTH) g(d)
),
segments AS (
    SELECT run_date, customer_id,
        CASE WHEN CAST(SUM(quantity * price) AS DOUBLE) >= 100 THEN 'High Value'
             WHEN CAST(SUM(quantity * price) AS DOUBLE) >= 50 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
        COALESCE(run_date - MAX(order_date) <= 30, FALSE) AS is_active
    FROM raw_sales JOIN runs ON epoch_us(extracted_at) < epoch_us(CAST(run_date AS TIMESTAMP))
    WHERE quantity > 0
    GROUP BY run_date, customer_id
),
marked AS (
    SELECT *, LAG((customer_segment, is_active)) OVER (PARTITION BY customer_id ORDER BY run_date) IS DISTINCT FROM (customer_segment, is_active) AS starts
    FROM segments
)
SELECT customer_id, customer_segment, is_active, run_date AS valid_from, LEAD(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) AS valid_to
FROM marked WHERE starts
