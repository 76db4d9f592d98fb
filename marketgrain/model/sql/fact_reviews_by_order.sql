SELECT * FROM order_scores
