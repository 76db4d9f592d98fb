SELECT
    if(delivery_late IS NULL, 'Unknown / not delivered', if(delivery_late, 'Late', 'On time or early'))
        AS delivery_result,
    round(avg(avg_review_score)::DECIMAL(38, 12), 2)::DOUBLE AS avg_review_score,
    count(*) AS orders
FROM order_facts
LEFT JOIN order_scores USING (order_id)
GROUP BY 1
