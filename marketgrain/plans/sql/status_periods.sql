WITH versions AS (
    SELECT order_id, NULL AS changed_at, order_status FROM market_orders
    UNION ALL
    SELECT order_id, changed_at, first(order_status ORDER BY update_id DESC) FROM order_updates GROUP BY 1, 2
),
starts AS (
    SELECT *
    FROM versions
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
)
SELECT
    order_id,
    (row_number() OVER in_order)::INT AS period_number,
    order_status,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current,
    (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 / 86400 AS days_in_status
FROM starts
WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
