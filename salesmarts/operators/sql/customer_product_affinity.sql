-- Purchases, units, spend and date range per (customer, product).
SELECT customer_id, product_id,
       count(*) AS purchase_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * price) AS DOUBLE) AS total_spent,
       min(order_date) AS first_purchase_date,
       max(order_date) AS last_purchase_date
FROM raw_sales
WHERE quantity > 0 AND price > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
