-- uses: finite_lines
SELECT seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products,
       count(DISTINCT customer_unique_id) AS n_buyers, round(sum(total_value), 2) AS total_revenue,
       median(price) AS median_price,
       avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_handover_rate
FROM finite_lines WHERE seller_id IS NOT NULL GROUP BY ALL
