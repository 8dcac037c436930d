-- Model staging: positive quantity, any price.
SELECT order_id, customer_id, product_id, quantity, price,
       CAST(quantity * price AS DECIMAL(23, 2)) AS total_amount, order_date
FROM raw_sales
WHERE quantity > 0
