SELECT
    order_id,
    customer_unique_id,
    order_status,
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 1e6 / 86400 AS delivery_days,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        THEN coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
    END AS delivery_late,
    update_id AS last_update_id
FROM (
    SELECT * FROM latest_updates
    UNION ALL BY NAME
    SELECT * FROM market_orders ANTI JOIN order_updates USING (order_id)
)
LEFT JOIN market_customers USING (customer_id)
