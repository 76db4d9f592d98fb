SELECT
    level,
    area,
    count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT order_id) AS orders,
    sum(price)::DOUBLE AS product_revenue,
    latitude,
    longitude
FROM (
    SELECT *, unnest(['state', 'prefix']) AS level, unnest([customer_state, customer_zip_code_prefix]) AS area
    FROM order_facts
    WHERE has_customer
)
LEFT JOIN order_items USING (order_id)
LEFT JOIN prefix_points ON prefix = if(level = 'prefix', area, NULL)
GROUP BY ALL
