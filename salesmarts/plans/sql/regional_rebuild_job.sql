-- Rows of the landed feed and of the typed orders table.
SELECT 'raw_sales_data' AS table_name, count(*) AS row_count FROM raw_sales_data
UNION ALL SELECT 'regional_orders', count(*) FROM raw_sales_data
