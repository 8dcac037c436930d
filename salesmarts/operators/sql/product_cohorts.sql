-- Lines, revenue and units per product and month of sale (model staging).
SELECT product_id, strftime(order_date, '%Y-%m') AS cohort_month,
       count(order_id) AS orders,
       coalesce(CAST(sum(quantity * price) AS DOUBLE), 0.0) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM raw_sales
WHERE quantity > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY product_id, strftime(order_date, '%Y-%m')
