SELECT 'states' AS scope, order_id, count(order_item_id) AS item_lines, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM {dashboard/largest_state_orders}
LEFT JOIN order_items USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'categories', order_id, count(*), coalesce(sum(price), 0)::DOUBLE
FROM delivered_lines
WHERE has_customer AND purchase_month IS NOT NULL AND category_english IN ('Camping Gear', 'Board Games')
GROUP BY order_id
