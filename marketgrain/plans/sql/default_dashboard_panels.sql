WITH scoped AS (
    SELECT *
    FROM order_facts
    WHERE has_customer
        AND purchase_month IS NOT NULL
        AND order_status IN (SELECT value FROM {dashboard/filter_options} WHERE filter_name = 'status' AND is_default)
),
sold AS (
    SELECT *, coalesce(price, 0) AS amount FROM item_facts JOIN scoped USING (order_id)
)
SELECT panel, label, coalesce(value, 0) AS value
FROM (
    SELECT 'kpi', 'revenue', sum(amount)::DOUBLE FROM sold
    UNION ALL SELECT 'kpi', 'orders', count(*) FROM scoped
    UNION ALL SELECT 'kpi', 'customers', count(DISTINCT customer_unique_id) FROM scoped
    UNION ALL SELECT 'kpi', 'aov', sum(amount)::DOUBLE / (SELECT count(*) FROM scoped) FROM sold
    UNION ALL SELECT 'monthly_revenue', purchase_month, sum(amount) FROM sold GROUP BY 2
    UNION ALL SELECT 'category_revenue', category_english, sum(amount) FROM sold GROUP BY 2
    UNION ALL SELECT 'state_revenue', customer_state, sum(amount) FROM sold GROUP BY 2
    UNION ALL SELECT 'monthly_orders', purchase_month, count(*) FROM scoped GROUP BY 2
    UNION ALL
    SELECT 'review_scores', review_score::VARCHAR, count(*) FROM order_reviews JOIN scoped USING (order_id) GROUP BY 2
    UNION ALL
    SELECT 'payments', payment_type, sum(payment_value) FROM order_payments JOIN scoped USING (order_id) GROUP BY 2
) AS panels(panel, label, value)
WHERE label IS NOT NULL
