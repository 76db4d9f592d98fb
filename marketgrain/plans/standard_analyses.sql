-- The standard analyses in Spark SQL, for analysts to run on the stored model, copy and adapt.
--
-- Items are added up per order before any join, so that a huge order cannot skew it and orders need no distinct
-- count. Means go through nine places on their way to two, which keeps summation noise from deciding a half.

-- name: monthly_sales
WITH baskets AS (
    SELECT order_id, sum(price) AS revenue FROM fact_order_items GROUP BY ALL
)
SELECT purchase_month AS month, double(sum(revenue)) AS product_revenue, count(*) AS orders
FROM baskets
JOIN fact_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY month;

-- name: category_sales
-- Only items of known products have a category, so this leaves the others out.
WITH baskets AS (
    SELECT order_id, category_english AS category, sum(price) AS revenue, count(*) AS lines
    FROM fact_order_items
    WHERE category_english IS NOT NULL
    GROUP BY ALL
)
SELECT category, double(sum(revenue)) AS product_revenue, count(*) AS orders, sum(lines) AS item_lines
FROM baskets
WHERE order_id IN (SELECT order_id FROM fact_orders WHERE order_status = 'delivered')
GROUP BY ALL
ORDER BY product_revenue DESC NULLS LAST, category;

-- name: top_products
WITH baskets AS (
    SELECT order_id, product_id, category_english AS category, sum(price) AS revenue, count(*) AS lines
    FROM fact_order_items
    WHERE category_english IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, category, double(sum(revenue)) AS product_revenue, count(*) AS orders, sum(lines) AS item_lines
FROM baskets
WHERE order_id IN (SELECT order_id FROM fact_orders WHERE order_status = 'delivered')
GROUP BY ALL
ORDER BY product_revenue DESC NULLS LAST, product_id
LIMIT 20;

-- name: state_sales
WITH baskets AS (
    SELECT order_id, sum(price) AS revenue FROM fact_order_items GROUP BY ALL
), addresses AS (
    SELECT customer_id, customer_state AS state FROM dim_customers
)
SELECT
    state,
    double(sum(revenue)) AS product_revenue,
    count(*) AS orders,
    count(DISTINCT customer_unique_id) AS customers
FROM baskets
JOIN fact_orders USING (order_id)
JOIN addresses USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY product_revenue DESC NULLS LAST, state NULLS LAST;

-- name: delivery_kpis
SELECT
    round(round(avg(delivery_days), 9), 2) AS avg_delivery_days,
    count_if(delivery_late) AS late_orders,
    count(*) AS delivered_orders_with_dates,
    round(round(100 * avg(int(delivery_late)), 9), 2) AS late_pct
FROM fact_orders
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL;

-- name: review_distribution
SELECT avg_review_score AS review_score, count(*) AS orders
FROM fact_reviews_by_order
GROUP BY ALL
ORDER BY review_score;

-- name: delivery_review
SELECT
    decode(delivery_late, true, 'Late', false, 'On time or early', 'Unknown / not delivered') AS delivery_result,
    round(round(avg(avg_review_score), 9), 2) AS avg_review_score,
    count(*) AS orders
FROM fact_orders
LEFT JOIN fact_reviews_by_order USING (order_id)
GROUP BY delivery_late
ORDER BY orders DESC, delivery_result;

-- name: payment_methods
SELECT
    payment_type,
    count(*) AS payment_records,
    count(DISTINCT order_id) AS orders_using_method,
    double(sum(payment_value)) AS recorded_payment_value,
    round(avg(payment_installments), 2) AS avg_installments
FROM fact_payments
GROUP BY ALL
ORDER BY recorded_payment_value DESC NULLS LAST, payment_type NULLS LAST;

-- name: installment_patterns
SELECT payment_installments, count(*) AS payment_records, double(sum(payment_value)) AS recorded_payment_value
FROM fact_payments
GROUP BY ALL
ORDER BY payment_installments;

-- name: category_delivery
WITH deliveries AS (
    SELECT order_id, delivery_days AS days, avg_review_score AS score
    FROM fact_orders
    LEFT JOIN fact_reviews_by_order USING (order_id)
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
)
SELECT
    category,
    round(round(avg(days), 9), 2) AS avg_delivery_days,
    round(round(avg(score), 9), 2) AS avg_review_score,
    count(*) AS orders
FROM (SELECT DISTINCT order_id, category_english AS category FROM fact_order_items)
JOIN deliveries USING (order_id)
GROUP BY ALL
ORDER BY avg_delivery_days DESC, category NULLS LAST;
