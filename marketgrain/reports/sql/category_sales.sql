SELECT
    category_english AS category,
    sum(price)::DOUBLE AS product_revenue,
    count(DISTINCT order_id) AS orders,
    count(*) AS item_lines
FROM delivered_lines
GROUP BY 1
