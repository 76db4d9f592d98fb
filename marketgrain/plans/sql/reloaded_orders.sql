WITH missing AS {sources/missing_texts}
SELECT
    if(order_id IN (FROM missing), NULL, order_id) AS order_id,
    if(customer_unique_id IN (FROM missing), NULL, customer_unique_id) AS customer_unique_id,
    order_purchase_timestamp,
    purchase_date,
    purchase_month,
    delivery_days,
    delivery_late
FROM order_facts
