-- Rank-bin score of the distinct order count; ties by id, NULL id last.
WITH m AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), r AS (
    SELECT customer_id, total_orders,
           row_number() OVER (ORDER BY total_orders, customer_id NULLS LAST) AS r,
           count(*) OVER () AS n
    FROM m WHERE total_orders IS NOT NULL
)
SELECT m.customer_id, m.total_orders,
       CAST(CASE WHEN r.r IS NULL THEN NULL WHEN r.n = 1 THEN 1
                 ELSE greatest(1, (5 * (r.r - 1) + r.n - 2) // (r.n - 1)) END AS INTEGER) AS frequency_score
FROM m LEFT JOIN r ON m.customer_id IS NOT DISTINCT FROM r.customer_id
