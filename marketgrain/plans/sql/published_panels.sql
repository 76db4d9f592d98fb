SELECT 'kpi' AS panel, label, value, NULL::BIGINT AS orders
FROM (SELECT COLUMNS(*)::DOUBLE FROM {reports/dashboard_metrics})
UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'monthly_revenue', month, product_revenue, NULL FROM {reports/monthly_sales}
UNION ALL SELECT 'monthly_orders', month, orders, NULL FROM {reports/monthly_sales}
UNION ALL SELECT 'category_revenue', category, product_revenue, orders FROM {reports/category_sales}
UNION ALL (
    SELECT 'state_revenue', state, product_revenue, NULL FROM {reports/state_sales} ORDER BY 3 DESC, 2 LIMIT 15
)
UNION ALL (
    SELECT 'top_products', product_id, product_revenue, orders FROM {reports/top_products} ORDER BY 3 DESC, 2 LIMIT 15
)
UNION ALL SELECT 'payments', payment_type, recorded_payment_value, NULL FROM {reports/payment_methods}
UNION ALL SELECT 'delivery_review', delivery_result, avg_review_score, orders FROM {reports/delivery_review}
UNION ALL SELECT 'category_delivery', category, avg_delivery_days, orders FROM {reports/category_delivery}
UNION ALL
SELECT 'review_scores', rtrim(rtrim(round(review_score::DECIMAL(18, 9), 2)::VARCHAR, '0'), '.'), sum(orders), NULL
FROM {reports/review_distribution}
GROUP BY 2
