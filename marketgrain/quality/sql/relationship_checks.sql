SELECT * FROM (VALUES
    ('orders_without_customer', (SELECT count(*) FROM market_orders ANTI JOIN market_customers USING (customer_id))),
    ('items_without_order', (SELECT count(*) FROM order_items ANTI JOIN market_orders USING (order_id))),
    ('items_without_product', (SELECT count(*) FROM order_items ANTI JOIN products USING (product_id))),
    ('items_without_seller', (SELECT count(*) FROM order_items ANTI JOIN sellers USING (seller_id))),
    ('payments_without_order', (SELECT count(*) FROM order_payments ANTI JOIN market_orders USING (order_id))),
    ('reviews_without_order', (SELECT count(*) FROM order_reviews ANTI JOIN market_orders USING (order_id))),
    ('duplicate_order_primary_keys',
        (SELECT count(*) - count(DISTINCT row(order_id)) FROM market_orders)),
    ('duplicate_customer_primary_keys',
        (SELECT count(*) - count(DISTINCT row(customer_id)) FROM market_customers)),
    ('duplicate_product_primary_keys',
        (SELECT count(*) - count(DISTINCT row(product_id)) FROM products)),
    ('duplicate_seller_primary_keys',
        (SELECT count(*) - count(DISTINCT row(seller_id)) FROM sellers)),
    ('duplicate_item_composite_keys',
        (SELECT count(*) - count(DISTINCT row(order_id, order_item_id)) FROM order_items)),
    ('duplicate_payment_composite_keys',
        (SELECT count(*) - count(DISTINCT row(order_id, payment_sequential)) FROM order_payments)),
    ('repeated_review_id_rows',
        (SELECT count(*) - count(DISTINCT row(review_id)) FROM order_reviews)),
    ('geolocation_exact_duplicate_rows', (SELECT count(*) - count(DISTINCT g) FROM geolocation g)),
    ('seller_zip_without_geo', (
        SELECT count(*) FROM sellers ANTI JOIN prefix_points ON prefix = seller_zip_code_prefix
    )),
    ('customer_zip_without_geo', (SELECT count(*) FROM {model/dim_customers} WHERE latitude IS NULL)),
    ('product_categories_without_translation', (
        SELECT count(product_category_name) FROM products ANTI JOIN category_translation USING (product_category_name)
    ))
) AS checks(check_name, row_count)
