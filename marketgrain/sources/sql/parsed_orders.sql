SELECT
    record_id,
    kept IS NULL AS rejected,
    kept[1] AS order_id,
    kept[2] AS customer_id,
    kept[3] AS order_status,
    try_strptime(kept[4], '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
    try_strptime(kept[5], '%Y-%m-%d %H:%M:%S') AS order_approved_at,
    try_strptime(kept[6], '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
    try_strptime(kept[7], '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
    try_strptime(kept[8], '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
FROM (SELECT *, if(len(fields) <= 8, fields, NULL) AS kept FROM {sources/record_fields})
WHERE source_name = 'orders'
