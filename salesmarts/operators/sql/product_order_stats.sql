-- Model product statistics; the NULL product is a group.
SELECT product_id,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity * price) AS DOUBLE) / nullif(count(quantity * price), 0) AS avg_order_value,
       stddev_samp(CAST(quantity * price AS DOUBLE)) AS revenue_std
FROM raw_sales WHERE quantity > 0
GROUP BY product_id
