-- Model customer mart: distinct orders; the NULL customer is a group.
SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity * price) AS DOUBLE) / nullif(count(quantity * price), 0) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM raw_sales
WHERE quantity > 0
GROUP BY customer_id
