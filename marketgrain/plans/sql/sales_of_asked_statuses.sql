SELECT
    status,
    sum(price)::DOUBLE AS product_revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS buyers
FROM (VALUES ('delivered'), ('canceled'), ('x'' OR ''1''=''1')) AS asked(status)
LEFT JOIN order_lines ON order_status = status
GROUP BY 1
