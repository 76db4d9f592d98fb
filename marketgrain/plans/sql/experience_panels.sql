WITH chosen AS (
    SELECT *
    FROM order_lines
    WHERE purchase_month BETWEEN '2023-01' AND '2024-09'
        AND order_status IN ('delivered', 'shipped')
        AND customer_state IN ('KV', 'ZR', 'TL', 'VN')
        AND category_english IN ('Camping Gear', 'Board Games', 'Unknown')
),
deliveries AS (
    SELECT * FROM dated_deliveries SEMI JOIN chosen USING (order_id)
)
SELECT panel, label, revenue, lines, orders, reviewed_orders, avg_delivery_days, late_rate, avg_review_score
FROM (
    SELECT
        'kpi' AS panel,
        'all' AS label,
        avg(delivery_days) AS avg_delivery_days,
        avg(delivery_late::INT) AS late_rate,
        (SELECT avg(review_score) FROM order_reviews SEMI JOIN chosen USING (order_id)) AS avg_review_score
    FROM deliveries
    UNION ALL BY NAME (
        SELECT
            'top_products' AS panel,
            product_id AS label,
            coalesce(sum(price), 0)::DOUBLE AS revenue,
            count(*) AS lines
        FROM chosen
        GROUP BY 2
        ORDER BY revenue DESC, label
        LIMIT 15
    )
    UNION ALL BY NAME
    SELECT
        'categories' AS panel,
        category_english AS label,
        avg(delivery_days) AS avg_delivery_days,
        count(*) AS orders,
        avg(avg_review_score) AS avg_review_score,
        count(review_records) AS reviewed_orders
    FROM (SELECT DISTINCT order_id, category_english FROM chosen)
    JOIN deliveries USING (order_id)
    LEFT JOIN order_scores USING (order_id)
    GROUP BY 2
    UNION ALL BY NAME
    SELECT
        'deliveries' AS panel,
        order_id AS label,
        delivery_days AS avg_delivery_days,
        delivery_late::DOUBLE AS late_rate,
        avg_review_score
    FROM deliveries
    JOIN order_scores USING (order_id)
)
