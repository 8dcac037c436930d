-- Rows per model table.
WITH s AS (SELECT * FROM raw_sales WHERE quantity > 0)
SELECT 'customer_metrics' AS table_name, (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM s) AS row_count
UNION ALL SELECT 'customer_segments', (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM s)
UNION ALL SELECT 'product_analysis', (SELECT count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM s)
