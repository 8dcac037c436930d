-- Regional order ids naming rows that differ.
WITH d AS (
    SELECT order_id, count(*) AS copies
    FROM raw_sales_data
    GROUP BY order_id, customer_id, order_date, region, gross_amount, tax_rate, discount_code, order_status
)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows_count, count(*) AS distinct_rows
FROM d GROUP BY order_id HAVING count(*) >= 2
