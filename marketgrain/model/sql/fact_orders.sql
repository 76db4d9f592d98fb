SELECT * EXCLUDE (has_customer, customer_state, customer_zip_code_prefix) FROM order_facts
