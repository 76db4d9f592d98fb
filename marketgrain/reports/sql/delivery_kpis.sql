SELECT
    round(avg(delivery_days)::DECIMAL(38, 12), 2)::DOUBLE AS avg_delivery_days,
    count(*) FILTER (delivery_late) AS late_orders,
    count(*) AS delivered_orders_with_dates,
    round(avg(100 * delivery_late::INT)::DECIMAL(38, 12), 2)::DOUBLE AS late_pct
FROM dated_deliveries
