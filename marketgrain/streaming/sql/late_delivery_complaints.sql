SELECT
    order_id,
    review_id,
    review_score,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 1e6 / 86400 AS days_late
FROM order_facts
JOIN order_reviews USING (order_id)
WHERE delivery_late
    AND review_score <= 2
    AND review_answer_timestamp >= order_delivered_customer_date
    AND review_answer_timestamp <= order_delivered_customer_date + INTERVAL 30 DAY
