-- Recency score: quintile bins of days since the last order, edges interpolated exactly.
WITH m AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), a AS (SELECT max(order_date) + 1 AS as_of FROM raw_sales),
d AS (SELECT customer_id, CAST(a.as_of - last_order_date AS INTEGER) AS d FROM m, a),
s AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS pos FROM d WHERE d IS NOT NULL),
n AS (SELECT count(*) AS n FROM s),
e AS (SELECT k, ((n - 1) * k) // 5 AS lo, ((n - 1) * k) % 5 AS rem FROM n, (SELECT unnest([1, 2, 3, 4]) AS k)),
edges AS (
    SELECT e.k, 5 * slo.d + e.rem * (coalesce(shi.d, slo.d) - slo.d) AS e5
    FROM e JOIN s slo ON slo.pos = e.lo LEFT JOIN s shi ON shi.pos = e.lo + 1
)
SELECT d.customer_id, d.d AS days_since_last_order,
       CAST(CASE WHEN d.d IS NULL THEN NULL
                 ELSE 5 - (SELECT count(*) FROM edges WHERE 5 * d.d > edges.e5) END AS INTEGER) AS recency_score
FROM d
