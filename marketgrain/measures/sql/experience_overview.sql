SELECT
    avg(delivery_days) AS average_delivery_days,
    avg(delivery_late::INT) AS late_delivery_rate,
    (SELECT avg(avg_review_score) FROM order_scores WHERE avg_review_score <= 3) AS average_order_review,
    (
        SELECT avg(p.delivery_days)
        FROM {model/fact_order_category} p
        WHERE p.order_status = 'delivered' AND category_english IN ('Camping Gear', 'Board Games')
    ) AS category_delivery_days
FROM order_facts
