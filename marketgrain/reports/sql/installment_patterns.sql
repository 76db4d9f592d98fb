SELECT payment_installments, count(*) AS payment_records, sum(payment_value)::DOUBLE AS recorded_payment_value
FROM order_payments
GROUP BY 1
