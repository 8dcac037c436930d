-- Model customer metrics with lifetime, order frequency, RFM scores and their sum.
WITH m AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           sum(quantity * price) AS rev,
           CAST(sum(quantity * price) AS DOUBLE) / nullif(count(quantity * price), 0) AS avg_order_value,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM raw_sales WHERE quantity > 0 GROUP BY customer_id
), a AS (SELECT max(order_date) + 1 AS as_of FROM raw_sales),
d AS (SELECT customer_id, CAST(a.as_of - last_order_date AS INTEGER) AS d FROM m, a),
s AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS pos FROM d WHERE d IS NOT NULL),
n AS (SELECT count(*) AS n FROM s),
e AS (SELECT k, ((n - 1) * k) // 5 AS lo, ((n - 1) * k) % 5 AS rem FROM n, (SELECT unnest([1, 2, 3, 4]) AS k)),
edges AS (
    SELECT e.k, 5 * slo.d + e.rem * (coalesce(shi.d, slo.d) - slo.d) AS e5
    FROM e JOIN s slo ON slo.pos = e.lo LEFT JOIN s shi ON shi.pos = e.lo + 1
),
rec AS (
    SELECT d.customer_id,
           CASE WHEN d.d IS NULL THEN NULL
                ELSE 5 - (SELECT count(*) FROM edges WHERE 5 * d.d > edges.e5) END AS recency_score
    FROM d
),
fr AS (
    SELECT customer_id, row_number() OVER (ORDER BY total_orders, customer_id NULLS LAST) AS r, count(*) OVER () AS n
    FROM m WHERE total_orders IS NOT NULL
),
mr AS (
    SELECT customer_id, row_number() OVER (ORDER BY rev, customer_id NULLS LAST) AS r, count(*) OVER () AS n
    FROM m WHERE rev IS NOT NULL
),
scored AS (
    SELECT m.customer_id, m.total_orders, CAST(m.rev AS DOUBLE) AS total_revenue, m.avg_order_value,
           m.first_order_date, m.last_order_date,
           CAST(m.last_order_date - m.first_order_date AS INTEGER) AS customer_lifetime_days,
           CAST(m.total_orders AS DOUBLE) / CAST(m.last_order_date - m.first_order_date + 1 AS DOUBLE) AS order_frequency,
           CAST(rec.recency_score AS INTEGER) AS recency_score,
           CAST(CASE WHEN fr.r IS NULL THEN NULL WHEN fr.n = 1 THEN 1 ELSE greatest(1, (5 * (fr.r - 1) + fr.n - 2) // (fr.n - 1)) END AS INTEGER) AS frequency_score,
           CAST(CASE WHEN mr.r IS NULL THEN NULL WHEN mr.n = 1 THEN 1 ELSE greatest(1, (5 * (mr.r - 1) + mr.n - 2) // (mr.n - 1)) END AS INTEGER) AS monetary_score
    FROM m
    LEFT JOIN rec ON m.customer_id IS NOT DISTINCT FROM rec.customer_id
    LEFT JOIN fr ON m.customer_id IS NOT DISTINCT FROM fr.customer_id
    LEFT JOIN mr ON m.customer_id IS NOT DISTINCT FROM mr.customer_id
)
SELECT *, CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score FROM scored
