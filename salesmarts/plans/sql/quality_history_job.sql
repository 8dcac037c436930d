WITH landed AS (
    SELECT *, CAST(extracted_at AT TIME ZONE 'UTC' AS date) AS run_date FROM raw_sales
), days AS (
    SELECT DISTINCT run_date FROM landed
)
SELECT d.run_date,
       count(*) FILTER (WHERE l.run_date = d.run_date) AS landed_rows,
       count(*) AS total_rows,
       count(*) FILTER (WHERE l.customer_id IS NULL) AS null_customers,
       count(*) - count(DISTINCT l.order_id) AS duplicate_rows,
       min(l.order_date) AS min_order_date,
       max(l.order_date) AS max_order_date
FROM days d JOIN landed l ON l.run_date <= d.run_date
GROUP BY d.run_date
