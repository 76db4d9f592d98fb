WITH chosen AS (
    SELECT *
    FROM order_facts
    LEFT JOIN order_scores USING (order_id)
    LEFT JOIN (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY 1) USING (order_id)
    WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
        AND order_status IN ('delivered', 'canceled')
        AND customer_state IN ('KV', 'VN', 'QD')
),
chosen_lines AS (
    SELECT * FROM chosen JOIN item_facts USING (order_id) WHERE category_english IN ('Board Games', 'Desk Lamps')
),
executive AS (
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
    GROUP BY 2
),
sales AS (
    SELECT
        section,
        label,
        sum(price)::DOUBLE AS product_revenue,
        sum(freight)::DOUBLE AS freight_value,
        count(DISTINCT order_id) AS orders_with_selected_items,
        sum(price)::DOUBLE / count(DISTINCT order_id) AS selected_category_aov
    FROM (
        SELECT
            order_id,
            price,
            freight_value AS freight,
            unnest(['category', 'month', 'state', 'product']) AS section,
            unnest([category_english, purchase_month, customer_state, product_id]) AS label
        FROM chosen_lines
    )
    GROUP BY 1, 2
    QUALIFY section <> 'product'
        OR row_number() OVER (PARTITION BY section ORDER BY sum(price) DESC NULLS LAST, label) <= 15
),
areas AS (
    SELECT
        section,
        label,
        count(DISTINCT customer_unique_id) AS customers,
        count(*) AS orders,
        sum(revenue)::DOUBLE AS product_revenue,
        latitude,
        longitude
    FROM (
        SELECT *, unnest(['state', 'prefix']) AS section, unnest([customer_state, customer_zip_code_prefix]) AS label
        FROM chosen
    )
    LEFT JOIN prefix_points ON prefix = if(section = 'prefix', label, NULL)
    GROUP BY ALL
),
experience AS (
    SELECT
        'total' AS section,
        'all' AS label,
        avg(delivery_days) AS average_delivery_days,
        avg(delivery_late::INT) AS late_delivery_rate,
        avg(avg_review_score) FILTER (avg_review_score <= 4) AS average_order_review,
        (
            SELECT avg(pairs.delivery_days)
            FROM (SELECT DISTINCT order_id, category_english, delivery_days, order_status FROM chosen_lines) AS pairs
            WHERE pairs.order_status = 'delivered'
        ) AS category_delivery_days
    FROM chosen
)
SELECT 'executive_overview' AS page, *
FROM executive UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, label))))
UNION ALL
SELECT 'sales_overview', *
FROM sales UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, label))))
UNION ALL
SELECT 'customer_geography', *
FROM areas UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, label))))
UNION ALL
SELECT 'experience_overview', *
FROM experience UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, label))))
