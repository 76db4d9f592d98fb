WITH routes AS (
    SELECT
        delivery_days,
        delivery_late,
        sin(radians(a.latitude)) * sin(radians(b.latitude))
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(a.longitude - b.longitude)) AS cosine
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
    JOIN dated_deliveries USING (order_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN prefix_points a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN prefix_points b ON b.prefix = customer_zip_code_prefix
)
SELECT
    (floor(6371 * acos(if(abs(cosine) > 1, sign(cosine), cosine)) / 250) * 250)::INT AS band_start_km,
    count(*) AS shipments,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_late::INT) AS late_rate
FROM routes
GROUP BY 1
