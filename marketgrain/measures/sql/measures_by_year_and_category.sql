WITH chosen AS (
    SELECT *, year(purchase_date)::INT AS year
    FROM order_facts
    LEFT JOIN order_scores USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(payment_value) AS paid
        FROM order_payments
        WHERE payment_type IN ('credit_card', 'debit_card')
        GROUP BY 1
    ) USING (order_id)
    WHERE customer_state IN ('KV', 'ZR', 'TL')
),
years AS (
    SELECT
        year,
        count(*) AS placed,
        count(*) FILTER (order_status = 'delivered') AS delivered_orders,
        count(DISTINCT customer_unique_id) AS customers,
        avg(delivery_days) AS average_delivery_days,
        count(*) FILTER (delivery_late) AS late_delivered_orders,
        count(delivery_late) AS dated_delivered_orders,
        avg(delivery_late::INT) AS late_delivery_rate,
        avg(avg_review_score) AS average_order_review,
        sum(paid)::DOUBLE AS payment_value
    FROM chosen
    GROUP BY 1
),
cells AS (
    SELECT
        year,
        category_english,
        sum(revenue)::DOUBLE AS product_revenue,
        sum(freight)::DOUBLE AS freight_value,
        count(*) AS baskets,
        avg(delivery_days) FILTER (category_english IS NOT NULL AND order_status = 'delivered') AS days,
        avg(avg_review_score) FILTER (category_english IS NOT NULL) AS score
    FROM chosen
    JOIN (
        SELECT order_id, category_english, sum(price) AS revenue, sum(freight_value) AS freight
        FROM item_facts
        GROUP BY 1, 2
    ) USING (order_id)
    GROUP BY 1, 2
)
SELECT
    years.year,
    category_english,
    product_revenue,
    freight_value,
    placed AS orders,
    delivered_orders,
    coalesce(baskets, 0) AS orders_with_selected_items,
    customers,
    product_revenue / placed AS average_order_value,
    product_revenue / baskets AS selected_category_aov,
    average_delivery_days,
    late_delivered_orders,
    dated_delivered_orders,
    late_delivery_rate,
    average_order_review,
    days AS category_delivery_days,
    score AS category_review_score,
    payment_value
FROM cells
RIGHT JOIN years ON years.year IS NOT DISTINCT FROM cells.year
