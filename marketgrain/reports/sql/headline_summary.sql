WITH best_category AS (
    SELECT * FROM {reports/category_sales} ORDER BY product_revenue DESC NULLS LAST, category NULLS LAST LIMIT 1
),
best_state AS (
    SELECT * FROM {reports/state_sales} ORDER BY product_revenue DESC NULLS LAST, state NULLS LAST LIMIT 1
),
delivered AS (
    SELECT (SELECT coalesce(sum(price), 0)::DOUBLE FROM delivered_lines) AS revenue, count(*) AS n
    FROM market_orders
    WHERE order_status = 'delivered'
)
SELECT
    (SELECT revenue FROM delivered) AS product_revenue,
    (SELECT n FROM delivered) AS delivered_orders,
    (SELECT revenue / nullif(n, 0) FROM delivered) AS average_order_value,
    (SELECT avg(delivery_days) FROM dated_deliveries) AS avg_delivery_days,
    (SELECT count(*) FROM dated_deliveries) AS dated_deliveries,
    (SELECT avg(delivery_late::INT) FROM dated_deliveries) AS late_share,
    (SELECT sum(s.avg_review_score) / count(*) FROM order_scores s) AS avg_review_score,
    (SELECT count(*) FROM order_scores) AS reviewed_orders,
    repeat_buyers,
    buyers,
    repeat_share,
    (SELECT category FROM best_category) AS top_category,
    (SELECT c.product_revenue FROM best_category c) AS top_category_revenue,
    (SELECT state FROM best_state) AS top_state,
    (SELECT s.product_revenue FROM best_state s) AS top_state_revenue
FROM {reports/repeat_buyers}
