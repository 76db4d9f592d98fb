SELECT dataset, f.field AS field, records, records - f.filled AS null_values, f.total AS total
FROM (
    SELECT 'dashboard_kpis', count(*), unnest([
        ('revenue', count(r.revenue), sum(r.revenue)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE),
        ('aov', count(r.aov), sum(r.aov)::DOUBLE),
        ('delivery', count(r.delivery), sum(r.delivery)::DOUBLE),
        ('late', count(r.late), sum(r.late)::DOUBLE),
        ('review', count(r.review), sum(r.review)::DOUBLE),
        ('repeat', count(r.repeat), sum(r.repeat)::DOUBLE),
        ('review_rows', count(r.review_rows), sum(r.review_rows)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/dashboard_kpis} r
    UNION ALL
    SELECT 'monthly_sales', count(*), unnest([
        ('month', count(r.month), sum(length(r.month))::DOUBLE),
        ('product_revenue', count(r.product_revenue), sum(r.product_revenue)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/monthly_sales} r
    UNION ALL
    SELECT 'category_sales', count(*), unnest([
        ('category', count(r.category), sum(length(r.category))::DOUBLE),
        ('product_revenue', count(r.product_revenue), sum(r.product_revenue)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE),
        ('item_lines', count(r.item_lines), sum(r.item_lines)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/category_sales} r
    UNION ALL
    SELECT 'top_products', count(*), unnest([
        ('product_id', count(r.product_id), sum(length(r.product_id))::DOUBLE),
        ('category', count(r.category), sum(length(r.category))::DOUBLE),
        ('product_revenue', count(r.product_revenue), sum(r.product_revenue)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE),
        ('item_lines', count(r.item_lines), sum(r.item_lines)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/top_products} r
    UNION ALL
    SELECT 'state_sales', count(*), unnest([
        ('state', count(r.state), sum(length(r.state))::DOUBLE),
        ('product_revenue', count(r.product_revenue), sum(r.product_revenue)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE),
        ('customers', count(r.customers), sum(r.customers)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/state_sales} r
    UNION ALL
    SELECT 'payment_methods', count(*), unnest([
        ('payment_type', count(r.payment_type), sum(length(r.payment_type))::DOUBLE),
        ('payment_records', count(r.payment_records), sum(r.payment_records)::DOUBLE),
        ('orders_using_method', count(r.orders_using_method), sum(r.orders_using_method)::DOUBLE),
        ('recorded_payment_value', count(r.recorded_payment_value), sum(r.recorded_payment_value)::DOUBLE),
        ('avg_installments', count(r.avg_installments), sum(r.avg_installments)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/payment_methods} r
    UNION ALL
    SELECT 'review_distribution', count(*), unnest([
        ('review_score', count(r.review_score), sum(r.review_score)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/review_distribution} r
    UNION ALL
    SELECT 'delivery_review', count(*), unnest([
        ('delivery_result', count(r.delivery_result), sum(length(r.delivery_result))::DOUBLE),
        ('avg_review_score', count(r.avg_review_score), sum(r.avg_review_score)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/delivery_review} r
    UNION ALL
    SELECT 'category_delivery', count(*), unnest([
        ('category', count(r.category), sum(length(r.category))::DOUBLE),
        ('avg_delivery_days', count(r.avg_delivery_days), sum(r.avg_delivery_days)::DOUBLE),
        ('avg_review_score', count(r.avg_review_score), sum(r.avg_review_score)::DOUBLE),
        ('orders', count(r.orders), sum(r.orders)::DOUBLE)
    ]::STRUCT(field VARCHAR, filled BIGINT, total DOUBLE)[])
    FROM {reports/category_delivery} r
) AS fields(dataset, records, f)
