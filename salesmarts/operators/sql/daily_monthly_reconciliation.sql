-- Monthly summary against the sum of its days.
WITH s AS (
    SELECT order_date, quantity * price AS amount
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND order_date IS NOT NULL
), mo AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sale_month, count(*) AS monthly_orders,
           CAST(sum(amount) AS DOUBLE) AS monthly_revenue
    FROM s GROUP BY 1
), da AS (
    SELECT order_date, count(*) AS n, CAST(sum(amount) AS DOUBLE) AS rev FROM s GROUP BY order_date
), dm AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sale_month, CAST(sum(n) AS BIGINT) AS daily_orders,
           CAST(sum(CAST(rev AS DECIMAL(38, 2))) AS DOUBLE) AS daily_revenue
    FROM da GROUP BY 1
)
SELECT coalesce(mo.sale_month, dm.sale_month) AS sale_month, monthly_orders, monthly_revenue,
       daily_orders, daily_revenue,
       coalesce(monthly_orders = daily_orders AND round(monthly_revenue, 2) = round(daily_revenue, 2), false) AS matches
FROM mo FULL OUTER JOIN dm ON mo.sale_month = dm.sale_month
