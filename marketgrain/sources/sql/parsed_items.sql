SELECT
    record_id,
    kept IS NULL AS rejected,
    kept[1] AS order_id,
    TRY_CAST(kept[2] AS INT) AS order_item_id,
    kept[3] AS product_id,
    kept[4] AS seller_id,
    try_strptime(kept[5], '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
    TRY_CAST(kept[6] AS DECIMAL(18, 2)) AS price,
    TRY_CAST(kept[7] AS DECIMAL(18, 2)) AS freight_value
FROM (SELECT *, if(len(fields) <= 7, fields, NULL) AS kept FROM {sources/record_fields})
WHERE source_name = 'items'
