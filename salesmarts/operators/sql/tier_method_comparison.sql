-- Warehouse tier beside model tier per product; the NULL product matches only itself.
WITH w AS (
    SELECT product_id, sum(quantity * price) AS rev
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
    GROUP BY product_id
), wt AS (
    SELECT product_id, rev,
           count(*) OVER (ORDER BY rev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           count(*) OVER () AS n
    FROM w
), wf AS (
    SELECT product_id, CAST(rev AS DOUBLE) AS warehouse_revenue,
           CASE WHEN 100 * (c - 1) >= 67 * (n - 1) THEN 'Gold'
                WHEN 100 * (c - 1) >= 33 * (n - 1) THEN 'Silver'
                ELSE 'Bronze' END AS warehouse_tier
    FROM wt
), m AS (
    SELECT product_id, sum(quantity * price) AS rev FROM raw_sales WHERE quantity > 0 GROUP BY product_id
), mt AS (
    SELECT product_id, rev, rank() OVER (ORDER BY rev ASC NULLS LAST) AS rk, count(*) OVER () AS n FROM m
), mf AS (
    SELECT product_id, CAST(rev AS DOUBLE) AS model_revenue,
           CASE WHEN n = 1 THEN 'Bronze'
                WHEN 100 * (rk - 1) >= 66 * (n - 1) THEN 'Gold'
                WHEN 100 * (rk - 1) >= 33 * (n - 1) THEN 'Silver'
                ELSE 'Bronze' END AS model_tier
    FROM mt
)
SELECT coalesce(wf.product_id, mf.product_id) AS product_id, warehouse_tier, model_tier,
       warehouse_revenue, model_revenue, coalesce(warehouse_tier = model_tier, false) AS same_tier
FROM wf FULL OUTER JOIN mf ON wf.product_id IS NOT DISTINCT FROM mf.product_id
