SELECT review_score AS score, count(*) AS reviews
FROM order_reviews
JOIN {dashboard/largest_state_orders} USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY 1
