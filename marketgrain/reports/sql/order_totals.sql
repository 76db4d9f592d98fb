SELECT
    order_id,
    order_status,
    (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS item_lines,
    (SELECT coalesce(sum(price), 0)::DOUBLE FROM order_items WHERE order_id = o.order_id) AS product_revenue,
    (SELECT coalesce(sum(freight_value), 0)::DOUBLE FROM order_items WHERE order_id = o.order_id) AS freight_value,
    (SELECT count(*) FROM order_payments WHERE order_id = o.order_id) AS payment_records,
    (SELECT coalesce(sum(payment_value), 0)::DOUBLE FROM order_payments WHERE order_id = o.order_id) AS payment_value,
    (SELECT count(*) FROM order_reviews WHERE order_id = o.order_id) AS review_records,
    (SELECT avg(review_score) FROM order_reviews WHERE order_id = o.order_id) AS avg_review_score
FROM market_orders o
