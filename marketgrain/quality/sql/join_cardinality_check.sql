SELECT
    join_name,
    left_repeated_keys,
    right_repeated_keys,
    right_repeated_keys = 0 AND (join_name <> 'orders_reviews' OR left_repeated_keys = 0) AS valid,
    left_rows,
    joined_rows
FROM (VALUES
    (
        'orders_customers',
        (SELECT count(*) FROM (SELECT 1 FROM market_orders GROUP BY customer_id HAVING count(customer_id) > 1)),
        (SELECT count(*) FROM (SELECT 1 FROM market_customers GROUP BY customer_id HAVING count(customer_id) > 1)),
        (SELECT count(*) FROM market_orders),
        (SELECT count(*) FROM market_orders LEFT JOIN market_customers USING (customer_id))
    ),
    (
        'items_products',
        (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY product_id HAVING count(product_id) > 1)),
        (SELECT count(*) FROM (SELECT 1 FROM products GROUP BY product_id HAVING count(product_id) > 1)),
        (SELECT count(*) FROM order_items),
        (SELECT count(*) FROM order_items LEFT JOIN products USING (product_id))
    ),
    (
        'products_translation',
        (SELECT count(*) FROM (SELECT product_category_name AS k FROM products GROUP BY k HAVING count(*) > 1)
            WHERE k IS NOT NULL),
        (SELECT count(*) FROM (SELECT product_category_name AS k FROM category_translation
            GROUP BY k HAVING count(*) > 1) WHERE k IS NOT NULL),
        (SELECT count(*) FROM products),
        (SELECT count(*) FROM products LEFT JOIN category_translation USING (product_category_name))
    ),
    (
        'items_orders',
        (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM (SELECT 1 FROM market_orders GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM order_items),
        (SELECT count(*) FROM order_items LEFT JOIN market_orders USING (order_id))
    ),
    (
        'items_payments',
        (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM (SELECT 1 FROM order_payments GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM order_items),
        (SELECT count(*) FROM order_items LEFT JOIN order_payments USING (order_id))
    ),
    (
        'customers_geolocation',
        (SELECT count(*) FROM (SELECT customer_zip_code_prefix AS k FROM market_customers
            GROUP BY k HAVING count(*) > 1) WHERE k IS NOT NULL),
        (SELECT count(*) FROM (SELECT geolocation_zip_code_prefix AS k FROM geolocation GROUP BY k HAVING count(*) > 1)
            WHERE k IS NOT NULL),
        (SELECT count(*) FROM market_customers),
        (SELECT count(*) FROM market_customers LEFT JOIN geolocation
            ON customer_zip_code_prefix = geolocation_zip_code_prefix)
    ),
    (
        'orders_reviews',
        (SELECT count(*) FROM (SELECT 1 FROM market_orders GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM (SELECT 1 FROM order_reviews GROUP BY order_id HAVING count(order_id) > 1)),
        (SELECT count(*) FROM market_orders),
        (SELECT count(*) FROM market_orders LEFT JOIN order_reviews USING (order_id))
    )
) AS joins(join_name, left_repeated_keys, right_repeated_keys, left_rows, joined_rows)
