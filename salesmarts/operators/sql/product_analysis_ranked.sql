-- Model product mart with revenue percent rank and a tier at 66 and 33.
WITH p AS (
    SELECT product_id,
           count(DISTINCT order_id) AS order_count,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           sum(quantity * price) AS rev,
           CAST(sum(quantity * price) AS DOUBLE) / nullif(count(quantity * price), 0) AS avg_order_value,
           stddev_samp(CAST(quantity * price AS DOUBLE)) AS revenue_std
    FROM raw_sales WHERE quantity > 0 GROUP BY product_id
), r AS (
    SELECT *, rank() OVER (ORDER BY rev ASC NULLS LAST) AS rk, count(*) OVER () AS n FROM p
)
SELECT product_id, order_count, total_quantity_sold, CAST(rev AS DOUBLE) AS total_revenue,
       avg_order_value, revenue_std,
       CASE WHEN n = 1 THEN 0.0 ELSE 100.0 * (rk - 1) / (n - 1) END AS revenue_percentile,
       CASE WHEN n = 1 THEN 'Bronze'
            WHEN 100 * (rk - 1) >= 66 * (n - 1) THEN 'Gold'
            WHEN 100 * (rk - 1) >= 33 * (n - 1) THEN 'Silver'
            ELSE 'Bronze' END AS product_tier
FROM r
