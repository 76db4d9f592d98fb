WITH buyers AS (
    SELECT
        customer_unique_id,
        max(purchase_date) AS last_day,
        count(DISTINCT order_id) AS orders,
        coalesce(sum(price), 0) AS revenue
    FROM order_facts
    LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY 1
)
SELECT
    customer_unique_id,
    (max(last_day) OVER () - last_day)::INT AS recency_days,
    orders,
    revenue::DOUBLE AS product_revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
    least(orders, 5)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
