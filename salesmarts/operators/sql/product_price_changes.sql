WITH lines AS (
    SELECT product_id, order_date AS sale_date, order_id, price AS unit_price,
        LAG(price) OVER w AS previous_price, LAG(order_date) OVER w AS previous_sale_date
    FROM raw_sales WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id, price)
)
SELECT * FROM lines WHERE unit_price <> previous_price
