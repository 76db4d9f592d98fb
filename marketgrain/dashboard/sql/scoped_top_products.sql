SELECT product_id, coalesce(sum(price), 0)::DOUBLE AS revenue, count(*) AS lines
FROM order_items
JOIN {dashboard/largest_state_orders} USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY 1
ORDER BY revenue DESC, product_id
LIMIT 15
