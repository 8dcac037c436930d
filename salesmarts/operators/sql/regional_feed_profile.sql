-- Per column of the regional feed: NULL, blank, distinct and untypeable values.
WITH t AS (
    SELECT *,
           nullif(trim(order_id, ' '), '') AS t_order_id,
           nullif(trim(customer_id, ' '), '') AS t_customer_id,
           nullif(trim(order_date, ' '), '') AS t_order_date,
           nullif(trim(region, ' '), '') AS t_region,
           nullif(trim(gross_amount, ' '), '') AS t_gross_amount,
           nullif(trim(tax_rate, ' '), '') AS t_tax_rate,
           nullif(trim(discount_code, ' '), '') AS t_discount_code,
           nullif(trim(order_status, ' '), '') AS t_order_status
    FROM raw_sales_data
), c AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_order_id, 'ORD-[0-9]+') THEN TRY_CAST(substr(t_order_id, 5) AS BIGINT) END AS p_order_id,
           CASE WHEN regexp_full_match(t_customer_id, '[0-9]+') THEN TRY_CAST(t_customer_id AS BIGINT) END AS p_customer_id,
           CASE WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?') THEN TRY_CAST(substr(t_order_date, 1, 10) AS DATE) END AS p_order_date,
           CASE WHEN regexp_full_match(t_gross_amount, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_gross_amount AS DECIMAL(12, 2)) END AS p_gross_amount,
           CASE WHEN regexp_full_match(t_tax_rate, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_tax_rate AS DECIMAL(5, 4)) END AS p_tax_rate
    FROM t
)
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_values, count(*) FILTER (WHERE trim(order_id, ' ') = '') AS blank_values, count(DISTINCT order_id) AS distinct_values, CAST(count(*) FILTER (WHERE t_order_id IS NOT NULL AND p_order_id IS NULL) AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_values, count(*) FILTER (WHERE trim(customer_id, ' ') = '') AS blank_values, count(DISTINCT customer_id) AS distinct_values, CAST(count(*) FILTER (WHERE t_customer_id IS NOT NULL AND p_customer_id IS NULL) AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_values, count(*) FILTER (WHERE trim(order_date, ' ') = '') AS blank_values, count(DISTINCT order_date) AS distinct_values, CAST(count(*) FILTER (WHERE t_order_date IS NOT NULL AND p_order_date IS NULL) AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_values, count(*) FILTER (WHERE trim(region, ' ') = '') AS blank_values, count(DISTINCT region) AS distinct_values, CAST(0 AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'gross_amount' AS column_name, count(*) FILTER (WHERE gross_amount IS NULL) AS null_values, count(*) FILTER (WHERE trim(gross_amount, ' ') = '') AS blank_values, count(DISTINCT gross_amount) AS distinct_values, CAST(count(*) FILTER (WHERE t_gross_amount IS NOT NULL AND p_gross_amount IS NULL) AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'tax_rate' AS column_name, count(*) FILTER (WHERE tax_rate IS NULL) AS null_values, count(*) FILTER (WHERE trim(tax_rate, ' ') = '') AS blank_values, count(DISTINCT tax_rate) AS distinct_values, CAST(count(*) FILTER (WHERE t_tax_rate IS NOT NULL AND p_tax_rate IS NULL) AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'discount_code' AS column_name, count(*) FILTER (WHERE discount_code IS NULL) AS null_values, count(*) FILTER (WHERE trim(discount_code, ' ') = '') AS blank_values, count(DISTINCT discount_code) AS distinct_values, CAST(0 AS BIGINT) AS untyped_values FROM c
UNION ALL
SELECT 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_values, count(*) FILTER (WHERE trim(order_status, ' ') = '') AS blank_values, count(DISTINCT order_status) AS distinct_values, CAST(0 AS BIGINT) AS untyped_values FROM c
