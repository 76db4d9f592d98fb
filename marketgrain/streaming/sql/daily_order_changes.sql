SELECT
    changed_at::DATE AS change_date,
    order_status,
    count(DISTINCT update_id) FILTER (received_at <= changed_at + INTERVAL 7 DAY) AS changes,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 7 DAY) AS late_changes
FROM order_updates
GROUP BY 1, 2
