SELECT delivery_late, avg(delivery_days) AS avg_delivery_days, count(*) AS orders FROM dated_deliveries GROUP BY 1
