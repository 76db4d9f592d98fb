SELECT
    purchase_month AS order_month,
    if(count(order_item_id) > 0, coalesce(sum(price), 0), NULL)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS orders
FROM {dashboard/largest_state_orders}
LEFT JOIN order_items USING (order_id)
GROUP BY 1
