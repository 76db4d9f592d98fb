SELECT
    revenue AS product_revenue,
    k.orders AS delivered_orders,
    aov AS average_order_value,
    delivery AS average_delivery_days,
    round(late::DECIMAL(38, 12), 3)::DOUBLE AS late_delivery_rate,
    review AS average_order_review
FROM {reports/dashboard_kpis} k
