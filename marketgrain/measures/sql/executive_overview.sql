WITH chosen AS (
    SELECT *
    FROM order_facts
    LEFT JOIN order_scores USING (order_id)
    LEFT JOIN (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY 1) USING (order_id)
    WHERE purchase_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
        AND order_status IN ('delivered', 'shipped')
        AND customer_state IN ('KV', 'ZR', 'TL')
)
SELECT
    ['month', 'state', 'total'][grouping(purchase_month, customer_state)] AS section,
    coalesce(purchase_month, customer_state, 'all') AS label,
    sum(revenue)::DOUBLE AS product_revenue,
    count(*) AS orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(DISTINCT customer_unique_id) AS customers,
    sum(revenue)::DOUBLE / count(*) AS average_order_value,
    avg(avg_review_score) AS average_order_review,
    avg(delivery_days) AS average_delivery_days
FROM chosen
GROUP BY GROUPING SETS (purchase_month, customer_state, ())
UNION ALL BY NAME
SELECT 'category' AS section, category_english AS label, sum(price)::DOUBLE AS product_revenue
FROM item_facts
SEMI JOIN chosen USING (order_id)
GROUP BY category_english
