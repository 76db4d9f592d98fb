WITH records AS (
    SELECT order_id, order_id AS placed, customer_unique_id AS buyer, delivery_late AS late FROM order_facts
    UNION ALL BY NAME SELECT order_id, price, freight_value AS freight FROM order_items
    UNION ALL BY NAME SELECT order_id, payment_value AS paid FROM order_payments
    UNION ALL BY NAME SELECT order_id, avg_review_score FROM order_scores
)
SELECT
    purchase_month AS year_month,
    customer_state,
    count(placed) AS orders,
    count(DISTINCT buyer) AS customers,
    sum(price)::DOUBLE AS product_revenue,
    sum(freight)::DOUBLE AS freight_value,
    sum(paid)::DOUBLE AS payment_value,
    sum(price)::DOUBLE / nullif(count(placed), 0) AS average_order_value,
    avg(avg_review_score) AS average_order_review,
    avg(late::INT) AS late_delivery_rate
FROM records
LEFT JOIN order_facts USING (order_id)
GROUP BY 1, 2
