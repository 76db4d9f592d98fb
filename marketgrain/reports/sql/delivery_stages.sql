SELECT
    purchase_month AS month,
    delivery_late,
    count(*) AS orders,
    avg(epoch(order_approved_at - order_purchase_timestamp)) / 86400 AS avg_approval_days,
    avg(epoch(order_delivered_carrier_date - order_approved_at)) / 86400 AS avg_handling_days,
    avg(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 86400 AS avg_transit_days,
    avg(delivery_days) AS avg_delivery_days
FROM dated_deliveries
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY 1, 2
