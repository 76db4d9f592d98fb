WITH sold AS (
    SELECT *
    FROM (SELECT * FROM latest_updates UNION ALL BY NAME FROM market_orders ANTI JOIN order_updates USING (order_id))
    JOIN item_facts USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT
    'category_sales' AS report,
    category_english AS label,
    sum(price)::DOUBLE AS product_revenue,
    count(DISTINCT order_id) AS orders,
    count(*) AS item_lines,
    NULL::BIGINT AS customers
FROM sold
GROUP BY 2
UNION ALL
SELECT 'state_sales', customer_state, sum(price), count(DISTINCT order_id), NULL, count(DISTINCT customer_unique_id)
FROM sold
JOIN market_customers USING (customer_id)
GROUP BY 2
UNION ALL
SELECT 'product_sales', product_id, sum(price), count(DISTINCT order_id), count(*), NULL
FROM sold
SEMI JOIN products USING (product_id)
GROUP BY 2
