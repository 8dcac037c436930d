-- raw_sales with its order month as yyyyMM.
SELECT order_id, customer_id, product_id, quantity, price, order_date, extracted_at,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month
FROM raw_sales
