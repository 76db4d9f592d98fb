WITH scoped AS {dashboard/largest_state_orders}
SELECT
    (SELECT avg(review_score) FROM order_reviews SEMI JOIN scoped USING (order_id)) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_late::INT) AS late_rate
FROM dated_deliveries
SEMI JOIN scoped USING (order_id)
