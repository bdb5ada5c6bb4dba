-- uses: orders_transformed
SELECT phase, run_timestamp,
       if(finished, (SELECT count(*) FROM orders_transformed), 0) AS row_count,
       if(finished, (SELECT round(sum(total_value), 2) FROM orders_transformed), NULL) AS total_revenue
FROM (VALUES ('stopped', '20250101_000000', true), ('stopped', '20250102_000000', false),
             ('restarted', '20250101_000000', true), ('restarted', '20250102_000000', true))
     AS sighting(phase, run_timestamp, finished)
