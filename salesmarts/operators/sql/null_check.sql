-- NULL values per column of raw_sales.
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM raw_sales
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_sales
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM raw_sales
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM raw_sales
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM raw_sales
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM raw_sales
UNION ALL SELECT 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM raw_sales
