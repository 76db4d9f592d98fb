SELECT
    order_id,
    owed::DOUBLE AS charged,
    received::DOUBLE AS paid,
    (received - owed)::DOUBLE AS difference,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM order_items) THEN 'no_items'
        WHEN order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
        WHEN received > owed THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM (
    SELECT
        order_id,
        (SELECT coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) FROM order_items WHERE order_id = o.order_id)
            AS owed,
        (SELECT coalesce(sum(payment_value), 0) FROM order_payments WHERE order_id = o.order_id) AS received
    FROM market_orders o
)
WHERE received <> owed
