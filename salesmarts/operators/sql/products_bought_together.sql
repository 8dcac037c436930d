WITH items AS (
    SELECT DISTINCT order_id, product_id FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
),
each AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, ea.orders AS orders_a, eb.orders AS orders_b,
    orders_together * (SELECT COUNT(DISTINCT order_id) FROM items)::DOUBLE / (ea.orders::DOUBLE * eb.orders) AS lift
FROM pairs JOIN each ea ON ea.product_id = product_a JOIN each eb ON eb.product_id = product_b
