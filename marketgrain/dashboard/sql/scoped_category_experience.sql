SELECT
    category_english,
    avg(delivery_days) AS avg_delivery_days,
    count(*) AS orders,
    avg(avg_review_score) AS avg_review_score,
    count(review_records) AS reviewed_orders
FROM (SELECT DISTINCT order_id, category_english FROM item_facts WHERE category_english IS NOT NULL)
JOIN dated_deliveries USING (order_id)
LEFT JOIN order_scores USING (order_id)
WHERE order_id IN (SELECT order_id FROM {dashboard/largest_state_orders})
GROUP BY 1
