SELECT order_id, order_status, finding
FROM (
    SELECT
        order_id,
        order_status,
        order_purchase_timestamp > order_approved_at AS approved_before_purchase,
        order_purchase_timestamp > order_delivered_carrier_date AS handed_over_before_purchase,
        order_approved_at > order_delivered_carrier_date AS handed_over_before_approval,
        order_approved_at > order_delivered_customer_date AS arrived_before_approval,
        order_approved_at IS NULL AND order_status = 'delivered' AS delivered_without_approval,
        order_delivered_carrier_date IS NULL AND order_status = 'delivered' AS delivered_without_handover,
        delivery_days < 0 AS arrived_before_purchase,
        order_delivered_carrier_date > order_delivered_customer_date AS arrived_before_handover,
        delivery_late IS NULL AND order_delivered_customer_date IS NOT NULL AS arrived_but_not_delivered,
        delivery_late IS NULL AND order_status = 'delivered' AS delivered_without_arrival,
        order_estimated_delivery_date IS NULL AND order_status = 'delivered' AS delivered_without_estimate,
        purchase_date IS NULL AS no_purchase_time
    FROM order_facts
)
UNPIVOT (broken FOR finding IN (COLUMNS(* EXCLUDE (order_id, order_status))))
WHERE broken
