-- uses: finite_lines
SELECT CASE WHEN grouping(customer_state) = 1 THEN 'total' WHEN grouping(customer_city) = 1 THEN 'state' ELSE 'city' END
           AS grain,
       customer_state, customer_city, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, round(sum(total_value), 2) AS total_revenue,
       total_revenue / n_orders AS mean_order_value
FROM finite_lines GROUP BY ROLLUP (customer_state, customer_city) HAVING count(*) > 0
