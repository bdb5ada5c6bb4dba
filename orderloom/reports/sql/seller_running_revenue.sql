-- uses: finite_lines
SELECT seller_id, order_id, order_purchase_timestamp, row_number() OVER statement AS entry_number,
       round(sum(total_value), 2) AS order_revenue, round(sum(sum(total_value)) OVER statement, 2) AS running_revenue
FROM finite_lines WHERE seller_id IS NOT NULL AND bought_at IS NOT NULL
GROUP BY seller_id, order_id, order_purchase_timestamp
WINDOW statement AS (PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id)
