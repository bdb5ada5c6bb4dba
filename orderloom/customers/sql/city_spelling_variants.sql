-- strip_accents equals decomposing and dropping the marks for names in Latin script.
-- uses: clean_customers
SELECT customer_state, customer_city, city_key,
       first_value(customer_city) OVER (PARTITION BY customer_state, city_key ORDER BY n_customers DESC, customer_city)
           AS preferred_city,
       n_customers, count(*) OVER (PARTITION BY customer_state, city_key) AS n_spellings
FROM (SELECT customer_state, customer_city, count(*) AS n_customers,
             trim(regexp_replace(lower(strip_accents(customer_city)), '[\s\v]+', ' ', 'g'), ' ') AS city_key
      FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY ALL)
WHERE city_key <> ''
