SELECT
    record_id,
    kept IS NULL AS rejected,
    kept[1] AS order_id,
    TRY_CAST(kept[2] AS INT) AS payment_sequential,
    kept[3] AS payment_type,
    TRY_CAST(kept[4] AS INT) AS payment_installments,
    TRY_CAST(kept[5] AS DECIMAL(18, 2)) AS payment_value
FROM (SELECT *, if(len(fields) <= 5, fields, NULL) AS kept FROM {sources/record_fields})
WHERE source_name = 'payments'
