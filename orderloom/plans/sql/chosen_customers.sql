-- The preferred raw copy of every account.
SELECT * FROM shop_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_city NULLS LAST, customer_state NULLS LAST, customer_unique_id NULLS LAST,
             customer_zip_code_prefix NULLS LAST) = 1
