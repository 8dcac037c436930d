-- The warehouse customer with the highest revenue; ties go to the smallest id.
SELECT customer_id, CAST(sum(quantity * price) AS DOUBLE) AS total_revenue
FROM raw_sales
WHERE quantity > 0 AND price > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY sum(quantity * price) DESC, customer_id ASC
LIMIT 1
