SELECT
    board,
    (row_number() OVER (PARTITION BY board ORDER BY value DESC NULLS LAST, label NULLS LAST))::INT AS place,
    label,
    value
FROM (
    SELECT 'categories', 25, category, product_revenue FROM {reports/category_sales}
    UNION ALL SELECT 'products', 15, product_id, product_revenue FROM {reports/top_products}
    UNION ALL SELECT 'states', 15, state, product_revenue FROM {reports/state_sales}
    UNION ALL SELECT 'payment_types', 10, payment_type, recorded_payment_value FROM {reports/payment_methods}
    UNION ALL SELECT 'slowest_categories', 10, category, avg_delivery_days FROM {reports/category_delivery}
) AS entries(board, places, label, value)
QUALIFY place <= places
