-- Lines whose product is not on the price list, per product.
SELECT r.product_id, count(*) AS rows_count, count(DISTINCT r.customer_id) AS customers,
       min(r.order_date) AS first_order_date, max(r.order_date) AS last_order_date
FROM raw_sales r
WHERE r.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_prices p WHERE p.product_id = r.product_id)
GROUP BY r.product_id
