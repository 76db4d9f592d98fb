SELECT purchase_month AS month, sum(price)::DOUBLE AS product_revenue, count(DISTINCT order_id) AS orders
FROM {plans/current_orders}
JOIN order_items USING (order_id)
WHERE order_status = 'delivered'
GROUP BY 1
