SELECT
    customer_unique_id,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_orders,
    coalesce(sum(price) FILTER (order_status = 'delivered'), 0)::DOUBLE AS delivered_product_revenue,
    if(count(DISTINCT order_id) > 1, 'Repeat', 'One-time') AS customer_type
FROM order_facts
LEFT JOIN order_items USING (order_id)
GROUP BY 1
