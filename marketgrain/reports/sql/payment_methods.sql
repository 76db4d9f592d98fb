SELECT
    payment_type,
    count(*) AS payment_records,
    count(DISTINCT order_id) AS orders_using_method,
    sum(payment_value)::DOUBLE AS recorded_payment_value,
    round(avg(payment_installments)::DECIMAL(38, 12), 2)::DOUBLE AS avg_installments
FROM order_payments
GROUP BY 1
