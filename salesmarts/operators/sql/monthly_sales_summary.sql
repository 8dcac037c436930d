-- Warehouse monthly summary; distinct counts over the whole month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sale_month,
       count(*) AS total_orders,
       CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity * price) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products
FROM raw_sales
WHERE quantity > 0 AND price > 0 AND order_date IS NOT NULL
GROUP BY CAST(date_trunc('month', order_date) AS DATE)
