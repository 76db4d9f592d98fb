SELECT
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS customers,
    coalesce(sum(price)::DOUBLE / count(DISTINCT order_id), 0) AS average_order_value
FROM {dashboard/leisure_lines}
