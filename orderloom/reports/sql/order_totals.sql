-- uses: finite_lines
SELECT order_id, customer_id, customer_state, order_purchase_timestamp, count(*) AS n_items,
       round(sum(price), 2) AS price_total, round(sum(freight_value), 2) AS freight_total,
       round(sum(total_value), 2) AS order_total, freight_total / nullif(order_total, 0) AS freight_share
FROM finite_lines GROUP BY order_id, customer_id, customer_state, order_purchase_timestamp
