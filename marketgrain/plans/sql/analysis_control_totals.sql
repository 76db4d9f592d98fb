SELECT * FROM (
    SELECT 'monthly_sales', count(*), sum(r.product_revenue::DECIMAL(28, 2))::DOUBLE
    FROM {reports/monthly_sales} r
    UNION ALL
    SELECT 'category_sales', count(*), sum(r.product_revenue::DECIMAL(28, 2))::DOUBLE
    FROM {reports/category_sales} r WHERE category IS NOT NULL
    UNION ALL
    SELECT 'top_products', count(*), sum(r.product_revenue::DECIMAL(28, 2))::DOUBLE
    FROM {reports/top_products} r
    UNION ALL
    SELECT 'state_sales', count(*), sum(r.product_revenue::DECIMAL(28, 2))::DOUBLE
    FROM {reports/state_sales} r
    UNION ALL
    SELECT 'delivery_kpis', count(*), sum(r.delivered_orders_with_dates::DECIMAL(28, 2))::DOUBLE
    FROM {reports/delivery_kpis} r
    UNION ALL
    SELECT 'review_distribution', count(*), sum(r.orders::DECIMAL(28, 2))::DOUBLE
    FROM {reports/review_distribution} r
    UNION ALL
    SELECT 'delivery_review', count(*), sum(r.orders::DECIMAL(28, 2))::DOUBLE
    FROM {reports/delivery_review} r
    UNION ALL
    SELECT 'payment_methods', count(*), sum(r.recorded_payment_value::DECIMAL(28, 2))::DOUBLE
    FROM {reports/payment_methods} r
    UNION ALL
    SELECT 'installment_patterns', count(*), sum(r.recorded_payment_value::DECIMAL(28, 2))::DOUBLE
    FROM {reports/installment_patterns} r
    UNION ALL
    SELECT 'category_delivery', count(*), sum(r.orders::DECIMAL(28, 2))::DOUBLE
    FROM {reports/category_delivery} r
) AS totals(analysis, row_count, control_total)
