SELECT
    year(purchase_date)::INT AS year,
    'Q' || quarter(purchase_date) AS quarter,
    sum(revenue)::DOUBLE AS product_revenue,
    count(lines) AS orders_with_selected_items,
    sum(paid)::DOUBLE AS payment_value,
    count(*) AS orders,
    sum(revenue)::DOUBLE / count(*) AS average_order_value,
    sum(revenue)::DOUBLE / count(lines) AS selected_category_aov
FROM order_facts
LEFT JOIN (
    SELECT order_id, sum(price) AS revenue, count(*) AS lines
    FROM order_items JOIN sellers USING (seller_id)
    WHERE seller_state = 'KV'
    GROUP BY 1
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid FROM order_payments WHERE payment_type = 'voucher' GROUP BY 1
) USING (order_id)
WHERE purchase_date IS NOT NULL
GROUP BY 1, 2
