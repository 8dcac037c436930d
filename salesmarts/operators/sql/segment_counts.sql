-- Customers and revenue per value segment and activity flag; revenues add up exactly.
WITH m AS (
    SELECT customer_id,
           CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
           max(order_date) AS last_order_date
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), a AS (SELECT max(order_date) + 1 AS as_of FROM raw_sales),
s AS (
    SELECT CASE WHEN total_revenue >= 100 THEN 'High Value'
                WHEN total_revenue >= 50 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_segment,
           coalesce(a.as_of - last_order_date <= 30, false) AS is_active,
           total_revenue
    FROM m, a
)
SELECT customer_segment, is_active, count(*) AS customers,
       CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue
FROM s GROUP BY customer_segment, is_active
