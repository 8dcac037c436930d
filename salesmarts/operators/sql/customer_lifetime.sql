-- Lifetime in days and orders per day of lifetime.
WITH m AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
)
SELECT customer_id, total_orders, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS customer_lifetime_days,
       CAST(total_orders AS DOUBLE) / CAST(last_order_date - first_order_date + 1 AS DOUBLE) AS order_frequency
FROM m
