SELECT *
FROM order_facts
WHERE purchase_month BETWEEN '2023-03' AND '2024-06'
    AND order_status IN ('delivered', 'shipped', 'canceled')
    AND customer_state IN ('KV', 'ZR', 'TL')
