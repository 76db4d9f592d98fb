SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM {model/dim_date})),
    ('dim_geolocation', (SELECT count(*) FROM prefix_points)),
    ('dim_customers', (SELECT count(*) FROM market_customers)),
    ('dim_products', (SELECT count(*) FROM products)),
    ('dim_category', (SELECT count(*) FROM {model/dim_category})),
    ('dim_sellers', (SELECT count(*) FROM sellers)),
    ('fact_orders', (SELECT count(*) FROM market_orders)),
    ('fact_order_items', (SELECT count(*) FROM order_items)),
    ('fact_payments', (SELECT count(*) FROM order_payments)),
    ('fact_reviews', (SELECT count(*) FROM order_reviews)),
    ('fact_reviews_by_order', (SELECT count(*) FROM order_scores)),
    ('fact_order_category', (SELECT count(*) FROM {model/fact_order_category})),
    ('data_quality_audit', 9),
    ('relationship_checks', 17)
) AS counts(table_name, row_count)
