SELECT
    section,
    label,
    sum(price)::DOUBLE AS product_revenue,
    sum(freight)::DOUBLE AS freight_value,
    count(DISTINCT order_id) AS orders_with_selected_items,
    sum(price)::DOUBLE / count(DISTINCT order_id) AS selected_category_aov
FROM (
    SELECT
        order_id,
        price,
        freight_value AS freight,
        unnest(['category', 'month', 'state', 'product']) AS section,
        unnest([category_english, purchase_month, customer_state, product_id]) AS label
    FROM order_lines
    WHERE category_english IN ('Camping Gear', 'Desk Lamps', 'Unknown')
)
GROUP BY 1, 2
QUALIFY section <> 'product'
    OR row_number() OVER (PARTITION BY section ORDER BY sum(price) DESC NULLS LAST, label) <= 15
