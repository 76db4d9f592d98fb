SELECT *, price AS item_revenue, (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS item_total_with_freight
FROM item_facts
