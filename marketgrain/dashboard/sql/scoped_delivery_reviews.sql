SELECT order_id, delivery_days, delivery_late, avg_review_score
FROM dated_deliveries
JOIN order_scores USING (order_id)
WHERE order_id IN (SELECT order_id FROM {dashboard/largest_state_orders})
