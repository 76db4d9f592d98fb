SELECT
    customer_state AS state,
    sum(price)::DOUBLE AS product_revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS customers
FROM delivered_lines
WHERE has_customer
GROUP BY 1
