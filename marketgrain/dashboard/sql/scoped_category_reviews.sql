SELECT category_english, avg(avg_review_score) AS avg_review_score, count(*) AS orders
FROM (SELECT DISTINCT order_id, category_english FROM item_facts WHERE category_english IS NOT NULL)
JOIN {dashboard/scoped_delivery_reviews} USING (order_id)
GROUP BY 1
