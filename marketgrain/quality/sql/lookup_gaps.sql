SELECT gap, value, count(*) AS row_count
FROM (
    SELECT 'customer_prefix', customer_zip_code_prefix
    FROM market_customers ANTI JOIN geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
    UNION ALL
    SELECT 'seller_prefix', seller_zip_code_prefix
    FROM sellers ANTI JOIN geolocation ON geolocation_zip_code_prefix = seller_zip_code_prefix
    UNION ALL
    SELECT 'product_category', product_category_name
    FROM products ANTI JOIN category_translation USING (product_category_name)
) AS gaps(gap, value)
WHERE value IS NOT NULL
GROUP BY ALL
