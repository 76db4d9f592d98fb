WITH sources(source_name, table_name) AS (
    VALUES
        ('orders', 'market_orders'), ('customers', 'market_customers'), ('items', 'order_items'),
        ('reviews', 'order_reviews'), ('payments', 'order_payments'), ('products', 'products'), ('sellers', 'sellers'),
        ('geolocation', 'geolocation'), ('translation', 'category_translation')
),
declared AS (
    SELECT source_name, column_name, data_type, ordinal_position, count(*) OVER (PARTITION BY source_name) AS width
    FROM sources
    JOIN information_schema.columns USING (table_name)
),
cells AS (
    SELECT
        *,
        len(fields) > width AS rejected,
        if(rejected, NULL, fields[ordinal_position]) AS text,
        CASE data_type
            WHEN 'VARCHAR' THEN length(text)::DOUBLE
            WHEN 'INTEGER' THEN TRY_CAST(text AS INT)
            WHEN 'DOUBLE' THEN TRY_CAST(text AS DOUBLE)
            WHEN 'DECIMAL(18,2)' THEN TRY_CAST(text AS DECIMAL(18, 2))
        END AS amount,
        amount IS NOT NULL OR data_type = 'TIMESTAMP' AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS loaded
    FROM declared
    LEFT JOIN {sources/record_fields} USING (source_name)
)
SELECT
    source_name,
    column_name,
    count(record_id) AS records,
    count(*) FILTER (rejected) AS rejected_records,
    count(*) FILTER (NOT rejected AND text IS NULL) AS missing_values,
    count(*) FILTER (text IS NOT NULL AND NOT loaded) AS unreadable_values,
    count(*) FILTER (loaded) AS loaded_values,
    fsum(amount) AS control_total
FROM cells
GROUP BY 1, 2
