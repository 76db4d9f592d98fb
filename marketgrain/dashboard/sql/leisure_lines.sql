SELECT *
FROM order_lines
WHERE has_customer
    AND purchase_month BETWEEN '2023-03' AND '2024-06'
    AND order_status IN ('delivered', 'shipped')
    AND category_english IN ('Camping Gear', 'Board Games', '3D Print-Parts')
