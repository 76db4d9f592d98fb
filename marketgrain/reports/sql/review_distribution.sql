SELECT avg_review_score AS review_score, count(*) AS orders FROM order_scores GROUP BY 1
