-- uses: scan_upload_customers, validate_uploads
WITH seen AS (
    SELECT snapshot, customer_id, customer_city AS city, upper(coalesce(customer_state, '')) AS state
    FROM scan_upload_customers
    WHERE customer_id IS NOT NULL
      AND snapshot IN (SELECT snapshot FROM validate_uploads WHERE table_name = 'customers' AND missing_columns = '')
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, customer_id ORDER BY customer_city NULLS LAST, customer_state NULLS LAST) = 1
), moved AS (
    SELECT * FROM seen WINDOW visits AS (PARTITION BY customer_id ORDER BY snapshot)
    QUALIFY city IS DISTINCT FROM lag(city) OVER visits OR state IS DISTINCT FROM lag(state) OVER visits
)
SELECT customer_id, (row_number() OVER moves)::INT AS version_number, city AS customer_city, state AS customer_state,
       snapshot AS valid_from, lead(snapshot) OVER moves AS valid_to
FROM moved WINDOW moves AS (PARTITION BY customer_id ORDER BY snapshot)
