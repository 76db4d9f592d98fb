-- Each record's fields without their quotes, and null where a value is missing.
SELECT record_id, source_name, list(if(content IN {sources/missing_texts}, NULL, content) ORDER BY place) AS fields
FROM (
    SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS content
    FROM (
        SELECT record_id, source_name, unnest(parts) AS field, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(',' || record_text, ',((?:"[^"]*")*[^,]*)', 1) AS parts
            FROM (
                FROM csv_records WHERE source_name IN ('orders', 'customers', 'items', 'reviews')
                UNION ALL
                FROM csv_extra_records
                WHERE source_name IN ('payments', 'products', 'sellers', 'geolocation', 'translation')
            )
        )
    )
)
GROUP BY 1, 2
