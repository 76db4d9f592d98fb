SELECT
    key_name,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
    count(value) AS distinct_keys,
    sum(if(value IS NULL, 0, n - 1))::BIGINT AS repeat_rows,
    count(value) FILTER (n > 1) AS keys_with_several_rows,
    max(if(value IS NULL, 0, n)) AS max_rows_per_key
FROM (
    SELECT 'orders.order_id', order_id, count(*)
    FROM market_orders GROUP BY 2 UNION ALL SELECT 'orders.order_id', NULL, 0
    UNION ALL
    SELECT 'orders.customer_id', customer_id, count(*)
    FROM market_orders GROUP BY 2 UNION ALL SELECT 'orders.customer_id', NULL, 0
    UNION ALL
    SELECT 'customers.customer_id', customer_id, count(*)
    FROM market_customers GROUP BY 2 UNION ALL SELECT 'customers.customer_id', NULL, 0
    UNION ALL
    SELECT 'customers.customer_unique_id', customer_unique_id, count(*)
    FROM market_customers GROUP BY 2 UNION ALL SELECT 'customers.customer_unique_id', NULL, 0
    UNION ALL
    SELECT 'items.order_id', order_id, count(*)
    FROM order_items GROUP BY 2 UNION ALL SELECT 'items.order_id', NULL, 0
    UNION ALL
    SELECT 'items.order_id+order_item_id', order_id || '/' || order_item_id, count(*)
    FROM order_items GROUP BY 2 UNION ALL SELECT 'items.order_id+order_item_id', NULL, 0
    UNION ALL
    SELECT 'payments.order_id', order_id, count(*)
    FROM order_payments GROUP BY 2 UNION ALL SELECT 'payments.order_id', NULL, 0
    UNION ALL
    SELECT 'payments.order_id+payment_sequential', order_id || '/' || payment_sequential, count(*)
    FROM order_payments GROUP BY 2 UNION ALL SELECT 'payments.order_id+payment_sequential', NULL, 0
    UNION ALL
    SELECT 'reviews.review_id', review_id, count(*)
    FROM order_reviews GROUP BY 2 UNION ALL SELECT 'reviews.review_id', NULL, 0
    UNION ALL
    SELECT 'reviews.order_id', order_id, count(*)
    FROM order_reviews GROUP BY 2 UNION ALL SELECT 'reviews.order_id', NULL, 0
    UNION ALL
    SELECT 'products.product_id', product_id, count(*)
    FROM products GROUP BY 2 UNION ALL SELECT 'products.product_id', NULL, 0
    UNION ALL
    SELECT 'sellers.seller_id', seller_id, count(*)
    FROM sellers GROUP BY 2 UNION ALL SELECT 'sellers.seller_id', NULL, 0
    UNION ALL
    SELECT 'geolocation.geolocation_zip_code_prefix', geolocation_zip_code_prefix, count(*)
    FROM geolocation GROUP BY 2 UNION ALL SELECT 'geolocation.geolocation_zip_code_prefix', NULL, 0
) AS counted(key_name, value, n)
GROUP BY 1
