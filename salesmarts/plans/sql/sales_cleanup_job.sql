SELECT order_id, customer_id, product_id, quantity, price, order_date,
    MIN(extracted_at) AS first_extracted_at, COUNT(*) AS deliveries,
    CASE WHEN quantity > 0 AND price > 0 THEN NULL WHEN price > 0 THEN 'quantity' WHEN quantity > 0 THEN 'price' ELSE 'quantity, price' END AS reason
FROM raw_sales
GROUP BY order_id, customer_id, product_id, quantity, price, order_date
