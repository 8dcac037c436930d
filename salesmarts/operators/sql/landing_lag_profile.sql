-- Rows and distinct orders per landing lag in days (landing date in UTC).
WITH l AS (
    SELECT CAST((DATE '1970-01-01' + CAST(floor(epoch_us(extracted_at) / 86400000000) AS INTEGER)) - order_date AS INTEGER) AS lag_days,
           order_id
    FROM raw_sales
)
SELECT lag_days, count(*) AS rows_count, count(DISTINCT order_id) AS order_ids FROM l GROUP BY lag_days
