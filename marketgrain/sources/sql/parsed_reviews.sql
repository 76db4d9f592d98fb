SELECT
    record_id,
    kept IS NULL AS rejected,
    kept[1] AS review_id,
    kept[2] AS order_id,
    TRY_CAST(kept[3] AS INT) AS review_score,
    kept[4] AS review_comment_title,
    kept[5] AS review_comment_message,
    try_strptime(kept[6], '%Y-%m-%d %H:%M:%S') AS review_creation_date,
    try_strptime(kept[7], '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
FROM (SELECT *, if(len(fields) <= 7, fields, NULL) AS kept FROM {sources/record_fields})
WHERE source_name = 'reviews'
