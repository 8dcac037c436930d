-- Revenue of each sale month as known after every landing month (UTC).
WITH l AS (
    SELECT date_trunc('month', order_date) AS s,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(extracted_at) / 86400000000) AS INTEGER)) AS l,
           quantity * price AS amount
    FROM raw_sales
    WHERE quantity > 0 AND price > 0 AND order_date IS NOT NULL
), pairs AS (SELECT s, l FROM l GROUP BY s, l)
SELECT CAST(p.s AS DATE) AS sale_month, CAST(p.l AS DATE) AS landed_month,
       count(*) FILTER (x.l = p.l) AS landed_lines,
       CAST(sum(amount) FILTER (x.l = p.l) AS DOUBLE) AS landed_revenue,
       CAST(sum(amount) FILTER (x.l <= p.l) AS DOUBLE) AS revenue_to_date,
       CAST(sum(amount) FILTER (x.l <= p.l) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS share_known
FROM pairs p JOIN l x ON x.s = p.s
GROUP BY p.s, p.l
