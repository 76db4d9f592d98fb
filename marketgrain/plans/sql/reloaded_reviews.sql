WITH missing AS {sources/missing_texts}
SELECT * REPLACE (
    if(review_id IN (FROM missing), NULL, review_id) AS review_id,
    if(order_id IN (FROM missing), NULL, order_id) AS order_id,
    if(review_comment_title IN (FROM missing), NULL, review_comment_title) AS review_comment_title,
    if(review_comment_message IN (FROM missing), NULL, review_comment_message) AS review_comment_message
)
FROM order_reviews
