WITH customers AS (
    SELECT MAX(order_date) - MIN(order_date) AS lifetime_days, DATE '2027-01-01' - MAX(order_date) <= 30 AS is_active
    FROM raw_sales WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL
),
counts AS (
    SELECT lifetime_days, COUNT(*) FILTER (NOT is_active) AS lost_customers, COUNT(*) FILTER (is_active) AS active_customers
    FROM customers GROUP BY lifetime_days
),
risks AS (SELECT *, SUM(lost_customers + active_customers) OVER (ORDER BY lifetime_days DESC) AS at_risk FROM counts)
SELECT lifetime_days, CAST(at_risk AS BIGINT) AS at_risk, lost_customers, active_customers,
    PRODUCT(1 - lost_customers / at_risk::DOUBLE) OVER (ORDER BY lifetime_days) AS survival
FROM risks
