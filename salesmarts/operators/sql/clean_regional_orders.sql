-- The regional feed typed: trimmed, empty text as NULL, each value parsed from one accepted form.
WITH t AS (
    SELECT nullif(trim(order_id, ' '), '') AS order_id,
           nullif(trim(customer_id, ' '), '') AS customer_id,
           nullif(trim(order_date, ' '), '') AS order_date,
           nullif(trim(region, ' '), '') AS region,
           nullif(trim(gross_amount, ' '), '') AS gross_amount,
           nullif(trim(tax_rate, ' '), '') AS tax_rate,
           nullif(trim(discount_code, ' '), '') AS discount_code,
           nullif(trim(order_status, ' '), '') AS order_status
    FROM raw_sales_data
)
SELECT order_id,
       CASE WHEN regexp_full_match(order_id, 'ORD-[0-9]+') THEN TRY_CAST(substr(order_id, 5) AS BIGINT) END AS order_number,
       CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
            THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date,
       CASE upper(region) WHEN 'NORTH AMERICA' THEN 'North America' WHEN 'EMEA' THEN 'EMEA'
                          WHEN 'APAC' THEN 'APAC' WHEN 'LATAM' THEN 'LATAM' ELSE region END AS region,
       CASE WHEN regexp_full_match(gross_amount, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(gross_amount AS DECIMAL(12, 2)) END AS gross_amount,
       CASE WHEN regexp_full_match(tax_rate, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tax_rate AS DECIMAL(5, 4)) END AS tax_rate,
       upper(discount_code) AS discount_code,
       lower(order_status) AS order_status
FROM t
