-- Rows written per warehouse mart.
WITH s AS (SELECT * FROM raw_sales WHERE quantity > 0 AND price > 0)
SELECT 'customer_metrics' AS table_name, (SELECT count(DISTINCT customer_id) FROM s) AS row_count
UNION ALL SELECT 'product_analysis', (SELECT count(DISTINCT product_id) FROM s)
UNION ALL SELECT 'daily_sales_summary', (SELECT count(DISTINCT order_date) FROM s)
UNION ALL SELECT 'monthly_sales_summary', (SELECT count(DISTINCT date_trunc('month', order_date)) FROM s)
UNION ALL SELECT 'customer_product_affinity',
    (SELECT count(*) FROM (SELECT DISTINCT customer_id, product_id FROM s WHERE customer_id IS NOT NULL AND product_id IS NOT NULL))
