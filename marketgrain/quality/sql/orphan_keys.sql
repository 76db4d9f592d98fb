SELECT check_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'orders_without_customer', customer_id FROM market_orders ANTI JOIN market_customers USING (customer_id)
    UNION ALL
    SELECT 'items_without_order', order_id FROM order_items ANTI JOIN market_orders USING (order_id)
    UNION ALL
    SELECT 'items_without_product', product_id FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'items_without_seller', seller_id FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'payments_without_order', order_id FROM order_payments ANTI JOIN market_orders USING (order_id)
    UNION ALL
    SELECT 'reviews_without_order', order_id FROM order_reviews ANTI JOIN market_orders USING (order_id)
) AS orphans(check_name, missing_key)
GROUP BY ALL
