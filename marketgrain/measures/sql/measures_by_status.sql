SELECT
    order_status,
    count(*) AS orders,
    (SELECT sum(price)::DOUBLE FROM order_lines l WHERE l.order_status = o.order_status) AS product_revenue,
    avg(delivery_days) AS average_delivery_days,
    (SELECT count(*) FROM order_facts a WHERE a.order_status = 'delivered') AS delivered_orders,
    (SELECT count(a.delivery_late) FROM order_facts a) AS dated_delivered_orders,
    (SELECT count(*) FROM order_facts a WHERE a.delivery_late) AS late_delivered_orders,
    (SELECT avg(a.delivery_late::INT) FROM order_facts a) AS late_delivery_rate,
    CASE WHEN order_status = 'delivered' THEN (
        SELECT avg(p.delivery_days) FROM {model/fact_order_category} p WHERE p.order_status = 'delivered'
    ) END AS category_delivery_days
FROM order_facts o
WHERE order_status IS NOT NULL
GROUP BY order_status
