SELECT
    order_id,
    category_english,
    coalesce(sum(price), 0)::DOUBLE AS category_product_revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS category_freight,
    count(*) AS item_lines,
    order_status,
    delivery_days,
    delivery_late,
    avg_review_score
FROM order_lines
LEFT JOIN order_scores USING (order_id)
WHERE category_english IS NOT NULL
GROUP BY ALL
