-- Lines below list price and the value given up, per listed product and month of sale.
WITH l AS (
    SELECT r.product_id, CAST(date_trunc('month', r.order_date) AS DATE) AS sale_month,
           r.quantity, r.price, r.quantity * r.price AS amount, p.list_price
    FROM raw_sales r JOIN product_prices p ON p.product_id = r.product_id
    WHERE r.quantity > 0 AND r.price > 0 AND r.order_date IS NOT NULL
)
SELECT product_id, sale_month, count(*) AS lines,
       count(*) FILTER (WHERE price < list_price) AS discounted_lines,
       CAST(sum(amount) AS DOUBLE) AS revenue,
       CAST(sum(quantity * list_price) AS DOUBLE) AS list_value,
       CAST(sum(quantity * list_price) - sum(amount) AS DOUBLE) AS discount_amount,
       CAST(count(*) FILTER (WHERE price < list_price) AS DOUBLE) / count(*) AS discounted_share
FROM l GROUP BY product_id, sale_month
