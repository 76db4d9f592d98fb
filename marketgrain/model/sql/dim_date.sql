SELECT
    day::DATE AS date,
    year(day)::INT AS year,
    'Q' || quarter(day) AS quarter,
    month(day)::INT AS month_number,
    monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month,
    strftime(day, '%Y%m')::INT AS year_month_sort
FROM (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS day FROM order_facts)
