-- uses: upload_outputs
WITH comparisons AS (
    SELECT * FROM (SELECT run AS snapshot, lag(run) OVER (ORDER BY run) AS previous_snapshot
                   FROM (SELECT DISTINCT run_timestamp AS run FROM upload_outputs)),
        unnest(['price', 'freight_value', 'total_value', 'customer_city', 'customer_state']) AS names(column_name)
    WHERE previous_snapshot IS NOT NULL
), cells AS (
    SELECT run_timestamp, unnest(['price', 'freight_value', 'total_value', 'customer_city', 'customer_state']) AS name,
           unnest([price, freight_value, total_value, 0, 0]) AS amount,
           unnest(['', '', '', customer_city, customer_state]) AS place
    FROM upload_outputs
), shares AS (
    SELECT snapshot, column_name, previous_snapshot,
           count(*) FILTER (run_timestamp = previous_snapshot) AS n_old,
           count(*) FILTER (run_timestamp = snapshot) AS n_new,
           n_old / nullif(sum(n_old) OVER whole, 0) - n_new / nullif(sum(n_new) OVER whole, 0) AS gap,
           sum(n_old) OVER so_far / nullif(sum(n_old) OVER whole, 0)
               - sum(n_new) OVER so_far / nullif(sum(n_new) OVER whole, 0) AS running_gap
    FROM comparisons
    LEFT JOIN cells ON name = column_name AND run_timestamp IN (snapshot, previous_snapshot) AND isfinite(amount)
    GROUP BY snapshot, column_name, previous_snapshot, amount, place
    WINDOW whole AS (PARTITION BY snapshot, column_name), so_far AS (PARTITION BY snapshot, column_name ORDER BY amount)
)
SELECT snapshot, column_name, previous_snapshot, sum(n_old)::BIGINT AS old_count, sum(n_new)::BIGINT AS new_count,
       if(column_name LIKE 'customer%', sum(abs(gap)) / 2, max(abs(running_gap))) AS distance
FROM shares GROUP BY snapshot, column_name, previous_snapshot
