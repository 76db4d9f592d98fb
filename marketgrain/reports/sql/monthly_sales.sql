SELECT purchase_month AS month, sum(price)::DOUBLE AS product_revenue, count(DISTINCT order_id) AS orders
FROM delivered_lines
GROUP BY 1
