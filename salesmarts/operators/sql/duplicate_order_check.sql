-- Rows beyond one per order id.
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS distinct_order_ids,
       count(*) - count(DISTINCT order_id) AS duplicate_rows
FROM raw_sales
