-- The run report rows: raw count, mart counts, tiers, top customer and top product.
WITH s AS (SELECT *, quantity * price AS amount FROM raw_sales WHERE quantity > 0 AND price > 0),
p AS (
    SELECT product_id, sum(amount) AS rev FROM s WHERE product_id IS NOT NULL GROUP BY product_id
), pt AS (
    SELECT product_id, rev,
           CASE WHEN 100 * (count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) >= 67 * (count(*) OVER () - 1) THEN 'Gold'
                WHEN 100 * (count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) >= 33 * (count(*) OVER () - 1) THEN 'Silver'
                ELSE 'Bronze' END AS tier
    FROM p
), c AS (
    SELECT customer_id, sum(amount) AS rev FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
), topc AS (SELECT * FROM c ORDER BY rev DESC, customer_id LIMIT 1),
topp AS (SELECT * FROM pt ORDER BY rev DESC, product_id LIMIT 1)
SELECT 'raw' AS section, 'records' AS metric, CAST(count(*) AS VARCHAR) AS value FROM raw_sales
UNION ALL SELECT 'marts', 'customer_metrics', CAST(count(*) AS VARCHAR) FROM c
UNION ALL SELECT 'marts', 'product_analysis', CAST(count(*) AS VARCHAR) FROM p
UNION ALL SELECT 'marts', 'daily_sales_summary', CAST(count(DISTINCT order_date) AS VARCHAR) FROM s
UNION ALL SELECT 'marts', 'monthly_sales_summary', CAST(count(DISTINCT date_trunc('month', order_date)) AS VARCHAR) FROM s
UNION ALL SELECT 'marts', 'customer_product_affinity', CAST(count(*) AS VARCHAR)
    FROM (SELECT DISTINCT customer_id, product_id FROM s WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
UNION ALL SELECT 'tiers', tier, CAST(count(*) AS VARCHAR) FROM pt GROUP BY tier
UNION ALL SELECT 'top_customer', 'customer_id', CAST(customer_id AS VARCHAR) FROM topc
UNION ALL SELECT 'top_customer', 'total_revenue', CAST(CAST(rev AS DECIMAL(38, 2)) AS VARCHAR) FROM topc
UNION ALL SELECT 'top_product', 'product_id', CAST(product_id AS VARCHAR) FROM topp
UNION ALL SELECT 'top_product', 'product_tier', tier FROM topp
UNION ALL SELECT 'top_product', 'total_revenue', CAST(CAST(rev AS DECIMAL(38, 2)) AS VARCHAR) FROM topp
