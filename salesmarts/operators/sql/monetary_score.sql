-- Rank-bin score of revenue; ties by id, NULL id last; NULL revenue scores NULL.
WITH m AS (
    SELECT customer_id, sum(quantity * price) AS rev
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), r AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY rev, customer_id NULLS LAST) AS r,
           count(*) OVER () AS n
    FROM m WHERE rev IS NOT NULL
)
SELECT m.customer_id, CAST(m.rev AS DOUBLE) AS total_revenue,
       CAST(CASE WHEN r.r IS NULL THEN NULL WHEN r.n = 1 THEN 1
                 ELSE greatest(1, (5 * (r.r - 1) + r.n - 2) // (r.n - 1)) END AS INTEGER) AS monetary_score
FROM m LEFT JOIN r ON m.customer_id IS NOT DISTINCT FROM r.customer_id
