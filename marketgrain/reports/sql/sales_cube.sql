SELECT
    ['month+state+category', 'month+state', 'month+category', 'month', 'state+category', 'state', 'category', 'total']
        [1 + grouping(purchase_month, customer_state, category_english)] AS grain,
    purchase_month AS month,
    customer_state AS state,
    category_english AS category,
    sum(price)::DOUBLE AS product_revenue,
    count(*) AS item_lines,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS buyers
FROM delivered_lines
GROUP BY CUBE (purchase_month, customer_state, category_english)
HAVING count(*) > 0
