SELECT
    customer_state,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS customers
FROM {dashboard/leisure_lines}
WHERE customer_state IS NOT NULL
GROUP BY 1
