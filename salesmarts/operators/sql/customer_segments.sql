-- Value segments and activity; the run date is the day after the last order date.
WITH m AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
           CAST(sum(quantity * price) AS DOUBLE) / nullif(count(quantity * price), 0) AS avg_order_value,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), a AS (SELECT max(order_date) + 1 AS as_of FROM raw_sales)
SELECT m.*,
       CASE WHEN total_revenue >= 100 THEN 'High Value'
            WHEN total_revenue >= 50 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment,
       CAST(a.as_of - last_order_date AS INTEGER) AS days_since_last_order,
       coalesce(a.as_of - last_order_date <= 30, false) AS is_active
FROM m, a
