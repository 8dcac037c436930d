-- Rows, orders, customers and gross amount per region, order month and status of the typed feed.
WITH t AS (
    SELECT nullif(trim(order_id, ' '), '') AS order_id,
           nullif(trim(customer_id, ' '), '') AS customer_id,
           nullif(trim(order_date, ' '), '') AS order_date,
           nullif(trim(region, ' '), '') AS region,
           nullif(trim(gross_amount, ' '), '') AS gross_amount,
           nullif(trim(order_status, ' '), '') AS order_status
    FROM raw_sales_data
), c AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
                THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date,
           CASE upper(region) WHEN 'NORTH AMERICA' THEN 'North America' WHEN 'EMEA' THEN 'EMEA'
                              WHEN 'APAC' THEN 'APAC' WHEN 'LATAM' THEN 'LATAM' ELSE region END AS region,
           CASE WHEN regexp_full_match(gross_amount, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(gross_amount AS DECIMAL(12, 2)) END AS gross_amount,
           lower(order_status) AS order_status
    FROM t
)
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_status,
       count(*) AS rows_count, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(gross_amount) AS DOUBLE) AS gross_amount
FROM c
GROUP BY region, CAST(date_trunc('month', order_date) AS DATE), order_status
