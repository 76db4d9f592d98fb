SELECT
    category_english,
    revenue AS product_revenue,
    count(*) AS orders_with_selected_items,
    revenue / count(*) AS selected_category_aov,
    avg(avg_review_score) AS category_review_score,
    avg(delivery_days) FILTER (order_status = 'delivered') AS category_delivery_days,
    (SELECT count(*) FROM market_orders) AS orders,
    (SELECT sum(p.payment_value)::DOUBLE FROM order_payments p) AS payment_value,
    revenue / (SELECT nullif(count(*), 0) FROM market_orders) AS average_order_value
FROM {model/fact_order_category}
JOIN (SELECT category_english, sum(price)::DOUBLE AS revenue FROM item_facts GROUP BY 1) USING (category_english)
GROUP BY category_english, revenue
