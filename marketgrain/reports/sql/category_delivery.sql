SELECT
    category_english AS category,
    round(avg(delivery_days)::DECIMAL(38, 12), 2)::DOUBLE AS avg_delivery_days,
    round(avg(avg_review_score)::DECIMAL(38, 12), 2)::DOUBLE AS avg_review_score,
    count(*) AS orders
FROM (SELECT DISTINCT order_id, category_english FROM item_facts)
JOIN dated_deliveries USING (order_id)
LEFT JOIN order_scores USING (order_id)
GROUP BY 1
