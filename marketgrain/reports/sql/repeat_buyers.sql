SELECT count(*) FILTER (b.orders > 1) AS repeat_buyers, count(*) AS buyers, avg((b.orders > 1)::INT) AS repeat_share
FROM {reports/customer_metrics} b
WHERE customer_unique_id IS NOT NULL
