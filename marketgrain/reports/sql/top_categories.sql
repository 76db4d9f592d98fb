SELECT * EXCLUDE (item_lines)
FROM {reports/category_sales}
ORDER BY product_revenue DESC NULLS LAST, category NULLS LAST
LIMIT 15
