-- Earliest and latest order date, and rows without one.
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_dates
FROM raw_sales
