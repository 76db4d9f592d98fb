SELECT
    floor(delivery_days)::INT AS delivery_day,
    floor(avg_review_score + 0.5)::INT AS score,
    delivery_late,
    count(*) AS orders
FROM {dashboard/scoped_delivery_reviews}
GROUP BY ALL
