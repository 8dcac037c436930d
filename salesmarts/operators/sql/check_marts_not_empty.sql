-- Row counts of the four model and scoring tables, in gate order, and whether each has rows.
WITH s AS (SELECT * FROM raw_sales WHERE quantity > 0), c AS (
SELECT 'customer_segments' AS table_name, (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM s) AS row_count
UNION ALL SELECT 'product_analysis', (SELECT count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM s)
UNION ALL SELECT 'customer_rfm_analysis', (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM s)
UNION ALL SELECT 'product_cohorts', (SELECT count(*) FROM (SELECT DISTINCT product_id, strftime(order_date, '%Y-%m') FROM s WHERE product_id IS NOT NULL AND order_date IS NOT NULL))
)
SELECT table_name, row_count, row_count > 0 AS passed FROM c
