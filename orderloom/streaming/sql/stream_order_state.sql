-- uses: usable_updates
SELECT *, coalesce(order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped'), false)
          AND last_changed_at + INTERVAL 1080 HOUR < max(last_changed_at) OVER () AS is_stalled
FROM (SELECT order_id, last(order_status ORDER BY changed_at, update_id) AS order_status,
             min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
             count(DISTINCT update_id) AS n_updates
      FROM usable_updates GROUP BY ALL)
