-- Interpolated 0.33 and 0.67 quantiles of warehouse product revenue, interpolated exactly in decimals.
WITH p AS (
    SELECT sum(quantity * price) AS rev
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL
    GROUP BY product_id
), s AS (SELECT rev, row_number() OVER (ORDER BY rev) - 1 AS pos FROM p),
n AS (SELECT count(*) AS n FROM s),
q AS (
    SELECT cut, ((n - 1) * cut) // 100 AS lo, ((n - 1) * cut) % 100 AS rem
    FROM n, (SELECT unnest([33, 67]) AS cut) WHERE n > 0
), v AS (
    SELECT q.cut,
           CAST(slo.rev + CAST(q.rem AS DECIMAL(38, 2)) * (coalesce(shi.rev, slo.rev) - slo.rev) / 100 AS DOUBLE) AS value
    FROM q JOIN s slo ON slo.pos = q.lo LEFT JOIN s shi ON shi.pos = q.lo + 1
)
SELECT (SELECT value FROM v WHERE cut = 33) AS p33, (SELECT value FROM v WHERE cut = 67) AS p67
