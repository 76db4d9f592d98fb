WITH RECURSIVE pairs AS (
    SELECT DISTINCT order_id, review_id FROM order_reviews
),
spokes AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY review_id) AS hub FROM pairs QUALIFY hub <> order_id
),
links AS (
    SELECT order_id AS a, hub AS b FROM spokes UNION SELECT hub, order_id FROM spokes
),
reached(origin, order_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = order_id
),
members AS (
    SELECT order_id, min(origin) AS group_id FROM reached GROUP BY 1
)
SELECT order_id, group_id, group_orders, group_reviews
FROM members
JOIN (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT review_id) AS group_reviews
    FROM members
    JOIN pairs USING (order_id)
    GROUP BY 1
) USING (group_id)
