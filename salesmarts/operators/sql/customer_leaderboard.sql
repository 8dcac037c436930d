-- All warehouse customers by revenue, highest first.
SELECT customer_id,
       count(*) AS total_orders,
       CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity * price) AS DOUBLE) / count(*) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(DISTINCT product_id) AS unique_products,
       CAST(sum(quantity) AS BIGINT) AS total_items_purchased
FROM raw_sales
WHERE quantity > 0 AND price > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY sum(quantity * price) DESC, customer_id ASC
