WITH source_rows AS (
    SELECT 'customers' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM market_customers
    UNION ALL SELECT 'geolocation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM geolocation
    UNION ALL SELECT 'items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_items
    UNION ALL SELECT 'payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_payments
    UNION ALL SELECT 'reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_reviews
    UNION ALL SELECT 'orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM market_orders
    UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products
    UNION ALL SELECT 'sellers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers
    UNION ALL SELECT 'translation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM category_translation
),
source_columns AS (
    SELECT 'customers' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE market_customers)
    UNION ALL SELECT 'geolocation', row_number() OVER (), * FROM (DESCRIBE geolocation)
    UNION ALL SELECT 'items', row_number() OVER (), * FROM (DESCRIBE order_items)
    UNION ALL SELECT 'payments', row_number() OVER (), * FROM (DESCRIBE order_payments)
    UNION ALL SELECT 'reviews', row_number() OVER (), * FROM (DESCRIBE order_reviews)
    UNION ALL SELECT 'orders', row_number() OVER (), * FROM (DESCRIBE market_orders)
    UNION ALL SELECT 'products', row_number() OVER (), * FROM (DESCRIBE products)
    UNION ALL SELECT 'sellers', row_number() OVER (), * FROM (DESCRIBE sellers)
    UNION ALL SELECT 'translation', row_number() OVER (), * FROM (DESCRIBE category_translation)
),
sizes AS (
    SELECT table_name, count(*) AS all_rows, count(DISTINCT cells) AS distinct_rows FROM source_rows GROUP BY 1
),
per_column AS (
    SELECT
        table_name,
        place,
        column_name,
        column_type,
        count(cells) FILTER (cells[place] IS NULL OR (column_type = 'DOUBLE' AND cells[place] LIKE '%nan')) AS missing,
        coalesce(min(cells[place])[:19], 'NaT') || ' to ' || coalesce(max(cells[place])[:19], 'NaT') AS span
    FROM source_columns
    LEFT JOIN source_rows USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(max(all_rows), 0) AS row_count,
    count(*)::INT AS column_count,
    coalesce(max(all_rows - distinct_rows), 0) AS duplicate_full_rows,
    sum(missing)::BIGINT AS missing_cells,
    coalesce(string_agg(column_name || '=' || missing, '; ' ORDER BY place) FILTER (missing > 0), '')
        AS missing_by_column,
    coalesce(string_agg(column_name || ': ' || span, '; ' ORDER BY place) FILTER (column_type = 'TIMESTAMP'), '')
        AS date_ranges
FROM per_column
LEFT JOIN sizes USING (table_name)
GROUP BY 1
