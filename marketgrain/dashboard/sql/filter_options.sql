SELECT DISTINCT *
FROM (
    SELECT 'month', purchase_month, true FROM order_facts
    UNION ALL SELECT 'state', customer_state, false FROM market_customers
    UNION ALL SELECT 'category', category_english, false FROM item_facts
    UNION ALL
    SELECT 'status', order_status, order_status = 'delivered' OR NOT bool_or(order_status = 'delivered') OVER ()
    FROM market_orders
) AS options(filter_name, value, is_default)
WHERE value IS NOT NULL
