SELECT
    record_id,
    kept IS NULL AS rejected,
    kept[1] AS customer_id,
    kept[2] AS customer_unique_id,
    kept[3] AS customer_zip_code_prefix,
    kept[4] AS customer_city,
    kept[5] AS customer_state
FROM (SELECT *, if(len(fields) <= 5, fields, NULL) AS kept FROM {sources/record_fields})
WHERE source_name = 'customers'
