SELECT
    order_status,
    count(*) AS orders,
    count(*) FILTER (delivery_late) AS late_orders,
    avg(delivery_days) AS avg_delivery_days
FROM {plans/current_orders}
WHERE last_update_id IS NOT NULL
GROUP BY 1
