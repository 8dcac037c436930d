-- Warehouse product statistics.
SELECT product_id,
       count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price,
       count(DISTINCT customer_id) AS unique_customers
FROM raw_sales
WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
GROUP BY product_id
