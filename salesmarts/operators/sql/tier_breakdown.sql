-- Warehouse products per tier, alphabetical.
WITH p AS (
    SELECT product_id, sum(quantity * price) AS rev
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
    GROUP BY product_id
), c AS (
    SELECT count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n
    FROM p
), t AS (
    SELECT CASE WHEN 100 * (c - 1) >= 67 * (n - 1) THEN 'Gold'
                WHEN 100 * (c - 1) >= 33 * (n - 1) THEN 'Silver'
                ELSE 'Bronze' END AS product_tier
    FROM c
)
SELECT product_tier, count(*) AS count FROM t GROUP BY product_tier ORDER BY product_tier
