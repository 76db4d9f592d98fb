SELECT
    sum(price)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS orders,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 10), 2)::DOUBLE AS aov,
    (SELECT round(avg(d.delivery_days)::DECIMAL(38, 12), 2)::DOUBLE FROM dated_deliveries d) AS delivery,
    (SELECT avg(d.delivery_late::INT) FROM dated_deliveries d) AS late,
    (SELECT round(avg(avg_review_score)::DECIMAL(38, 12), 2)::DOUBLE FROM order_scores) AS review,
    (SELECT avg((b.orders > 1)::INT) FROM {reports/customer_metrics} b) AS repeat,
    (SELECT count(*) FROM order_reviews) AS review_rows
FROM delivered_lines
