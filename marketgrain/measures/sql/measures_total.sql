WITH sales AS (
    SELECT sum(price)::DOUBLE AS revenue, sum(freight_value)::DOUBLE AS freight, count(DISTINCT order_id) AS baskets
    FROM order_items
),
pairs AS {model/fact_order_category}
SELECT
    (SELECT revenue FROM sales) AS product_revenue,
    (SELECT freight FROM sales) AS freight_value,
    count(*) AS orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    (SELECT baskets FROM sales) AS orders_with_selected_items,
    count(DISTINCT customer_unique_id) AS customers,
    (SELECT revenue FROM sales) / nullif(count(*), 0) AS average_order_value,
    (SELECT revenue / baskets FROM sales) AS selected_category_aov,
    avg(delivery_days) AS average_delivery_days,
    count(*) FILTER (delivery_late) AS late_delivered_orders,
    count(delivery_late) AS dated_delivered_orders,
    avg(delivery_late::INT) AS late_delivery_rate,
    (SELECT avg(avg_review_score) FROM order_scores) AS average_order_review,
    (SELECT avg(p.delivery_days) FROM pairs p WHERE p.order_status = 'delivered') AS category_delivery_days,
    (SELECT avg(avg_review_score) FROM pairs) AS category_review_score,
    (SELECT sum(p.payment_value)::DOUBLE FROM order_payments p) AS payment_value
FROM order_facts
