SELECT
    payment_type,
    coalesce(sum(payment_value), 0)::DOUBLE AS recorded_value,
    count(*) AS payment_records,
    avg(payment_installments) AS avg_installments
FROM order_payments
WHERE payment_type IS NOT NULL AND order_id IN (SELECT order_id FROM {dashboard/leisure_lines})
GROUP BY 1
