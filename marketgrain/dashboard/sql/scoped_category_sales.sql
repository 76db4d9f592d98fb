SELECT category_english, coalesce(sum(price), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM item_facts
JOIN {dashboard/largest_state_orders} USING (order_id)
WHERE category_english IS NOT NULL
GROUP BY 1
