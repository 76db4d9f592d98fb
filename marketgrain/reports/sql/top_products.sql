SELECT
    product_id,
    category_english AS category,
    sum(price)::DOUBLE AS product_revenue,
    count(DISTINCT order_id) AS orders,
    count(*) AS item_lines
FROM delivered_lines
SEMI JOIN products USING (product_id)
GROUP BY 1, 2
ORDER BY product_revenue DESC NULLS LAST, product_id
LIMIT 20
