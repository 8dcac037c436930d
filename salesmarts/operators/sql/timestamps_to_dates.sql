-- raw_sales with its landing time narrowed to the UTC date.
SELECT order_id, customer_id, product_id, quantity, price, order_date,
       DATE '1970-01-01' + CAST(floor(epoch_us(extracted_at) / 86400000000) AS INTEGER) AS extracted_at
FROM raw_sales
