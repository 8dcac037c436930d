-- Buyers and revenue per month of first purchase and months since (warehouse staging).
WITH s AS (
    SELECT customer_id, date_trunc('month', order_date) AS m, quantity * price AS amount,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS c
    FROM raw_sales
    WHERE quantity > 0 AND price > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM s GROUP BY c)
SELECT CAST(s.c AS DATE) AS cohort_month, CAST(date_diff('month', s.c, s.m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM s JOIN sizes ON s.c = sizes.c
GROUP BY s.c, s.m, cohort_size
