-- Row counts of the six input tables.
SELECT 'raw_sales' AS table_name, count(*) AS row_count FROM raw_sales
UNION ALL SELECT 'raw_sales_data', count(*) FROM raw_sales_data
UNION ALL SELECT 'pending_sales', count(*) FROM pending_sales
UNION ALL SELECT 'pending_regional', count(*) FROM pending_regional
UNION ALL SELECT 'product_prices', count(*) FROM product_prices
UNION ALL SELECT 'schema_specs', count(*) FROM schema_specs
