WITH placed AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY customer_unique_id) AS first_date
    FROM order_facts
    WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
),
sized AS (
    SELECT *, count(DISTINCT customer_unique_id) OVER (PARTITION BY strftime(first_date, '%Y-%m')) AS cohort_size
    FROM placed
)
SELECT
    strftime(first_date, '%Y-%m') AS cohort_month,
    date_diff('month', date_trunc('month', first_date), date_trunc('month', purchase_date))::INT AS months_since,
    count(DISTINCT customer_unique_id) AS buyers,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) / max(cohort_size) AS retention,
    coalesce(sum(price) FILTER (order_status = 'delivered'), 0)::DOUBLE AS delivered_product_revenue
FROM sized
LEFT JOIN order_items USING (order_id)
GROUP BY 1, 2
