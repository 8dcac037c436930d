-- Gold warehouse products by revenue, highest first.
WITH p AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(quantity * price) AS rev,
           count(DISTINCT customer_id) AS unique_customers
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
    GROUP BY product_id
), c AS (
    SELECT *, count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n
    FROM p
), t AS (
    SELECT product_id,
           CASE WHEN 100 * (c - 1) >= 67 * (n - 1) THEN 'Gold'
                WHEN 100 * (c - 1) >= 33 * (n - 1) THEN 'Silver'
                ELSE 'Bronze' END AS product_tier,
           rev, total_quantity_sold, unique_customers
    FROM c
)
SELECT product_id, product_tier, CAST(rev AS DOUBLE) AS total_revenue, total_quantity_sold, unique_customers
FROM t WHERE product_tier = 'Gold' ORDER BY rev DESC, product_id ASC
