SELECT
    seller_id,
    seller_state,
    coalesce(sum(revenue), 0)::DOUBLE AS product_revenue,
    coalesce(sum(freight), 0)::DOUBLE AS freight_value,
    count(order_id) AS orders,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_late::INT) AS late_rate,
    avg(avg_review_score) AS avg_review_score
FROM sellers
LEFT JOIN (
    SELECT seller_id, order_id, sum(price) AS revenue, sum(freight_value) AS freight FROM delivered_lines GROUP BY 1, 2
) USING (seller_id)
LEFT JOIN dated_deliveries USING (order_id)
LEFT JOIN order_scores USING (order_id)
GROUP BY 1, 2
