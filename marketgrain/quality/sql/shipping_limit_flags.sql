SELECT
    order_id,
    order_item_id,
    shipping_limit_date,
    (epoch_us(shipping_limit_date) - (SELECT epoch_us(max(order_purchase_timestamp)) FROM market_orders)) / 1e6 / 86400
        AS days_beyond
FROM order_items
WHERE shipping_limit_date > (SELECT max(order_purchase_timestamp) FROM market_orders)
