-- uses: usable_updates, clean_order_items
SELECT order_id, delivered_at, count(total_value) AS n_items, round(sum(total_value), 2) AS order_total
FROM (SELECT order_id, min(changed_at) AS delivered_at
      FROM usable_updates WHERE order_status = 'delivered' GROUP BY ALL)
LEFT JOIN (SELECT * FROM clean_order_items WHERE isfinite(total_value)) USING (order_id)
GROUP BY ALL
