-- Relations that every cross-check statement may use (DuckDB).
prefix_points AS (
    SELECT
        geolocation_zip_code_prefix AS prefix,
        median(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS latitude,
        median(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS longitude
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY 1
),
named_products AS (
    SELECT
        p.*,
        t.product_category_name_english,
        regexp_replace(
            replace(coalesce(t.product_category_name_english, p.product_category_name, 'Unknown'), '_', ' '),
            '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'
        ) AS spaced_name
    FROM products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
labelled_products AS (
    SELECT
        * EXCLUDE (spaced_name),
        coalesce(array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(spaced_name, '\pL+|\PL+')], ''
        ), '') AS category_english
    FROM named_products
),
order_facts AS (
    SELECT
        o.*,
        c.customer_unique_id,
        o.order_purchase_timestamp::DATE AS purchase_date,
        strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
        (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 1e6 / 86400
            AS delivery_days,
        CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
            THEN coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
        END AS delivery_late,
        c.customer_id IS NOT NULL AS has_customer,
        c.customer_state,
        c.customer_zip_code_prefix
    FROM market_orders o
    LEFT JOIN market_customers c ON c.customer_id = o.customer_id
),
dated_deliveries AS (
    SELECT * FROM order_facts WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
),
item_facts AS (
    SELECT i.*, p.category_english FROM order_items i LEFT JOIN labelled_products p ON p.product_id = i.product_id
),
order_lines AS (
    SELECT * FROM item_facts LEFT JOIN order_facts USING (order_id)
),
delivered_lines AS (
    SELECT * FROM order_lines WHERE order_status = 'delivered'
),
order_scores AS (
    SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS review_records FROM order_reviews GROUP BY 1
),
latest_updates AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
