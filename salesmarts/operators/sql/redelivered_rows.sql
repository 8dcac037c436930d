-- Lines delivered by more than one sync.
SELECT order_id, customer_id, product_id, quantity, price, order_date,
       count(DISTINCT extracted_at) AS deliveries, count(*) AS rows_count,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM raw_sales
GROUP BY order_id, customer_id, product_id, quantity, price, order_date
HAVING count(DISTINCT extracted_at) > 1
