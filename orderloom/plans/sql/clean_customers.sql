-- uses: chosen_customers
SELECT * REPLACE (upper(coalesce(customer_state, '')) AS customer_state) FROM chosen_customers
