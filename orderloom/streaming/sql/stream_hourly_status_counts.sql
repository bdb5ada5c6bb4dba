-- uses: usable_updates
SELECT date_trunc('hour', changed_at) AS hour_start, order_status, count(*) AS n_changes,
       count(*) FILTER (first_received > changed_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT order_id, order_status, changed_at, min(received_at) AS first_received FROM usable_updates GROUP BY ALL)
GROUP BY ALL
