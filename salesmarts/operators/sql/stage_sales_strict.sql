-- Warehouse staging: positive quantity and price; line amount exact to the cent.
SELECT order_id, customer_id, product_id, order_date AS sale_date, quantity,
       price AS unit_price, CAST(quantity * price AS DECIMAL(23, 2)) AS total_amount
FROM raw_sales
WHERE quantity > 0 AND price > 0
