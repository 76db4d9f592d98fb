SELECT c.*, latitude, longitude
FROM market_customers c
LEFT JOIN prefix_points ON prefix = customer_zip_code_prefix
