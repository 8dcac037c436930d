-- Full rows that occur more than once.
SELECT order_id, customer_id, product_id, quantity, price, order_date, extracted_at, count(*) AS copies
FROM raw_sales
GROUP BY order_id, customer_id, product_id, quantity, price, order_date, extracted_at
HAVING count(*) > 1
