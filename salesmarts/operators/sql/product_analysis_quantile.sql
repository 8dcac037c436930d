-- Warehouse product mart with a tier against the 0.67 and 0.33 revenue quantiles, decided exactly.
WITH p AS (
    SELECT product_id,
           count(*) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           sum(quantity * price) AS rev,
           CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
           CAST(min(price) AS DOUBLE) AS min_price,
           CAST(max(price) AS DOUBLE) AS max_price,
           count(DISTINCT customer_id) AS unique_customers
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
    GROUP BY product_id
), c AS (
    SELECT *, count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n
    FROM p
)
SELECT product_id, total_orders, total_quantity_sold, CAST(rev AS DOUBLE) AS total_revenue,
       avg_price, min_price, max_price, unique_customers,
       CASE WHEN 100 * (c - 1) >= 67 * (n - 1) THEN 'Gold'
            WHEN 100 * (c - 1) >= 33 * (n - 1) THEN 'Silver'
            ELSE 'Bronze' END AS product_tier
FROM c
