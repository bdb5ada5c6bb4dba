-- uses: clean_orders, clean_customers
SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS n_orders,
       avg(duration) AS mean_days, quantile_cont(duration, 0.5) AS median_days,
       quantile_cont(duration, 0.9) AS p90_days,
       avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INT) AS late_rate
FROM (SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS duration
      FROM clean_orders JOIN clean_customers USING (customer_id))
WHERE is_delivered AND duration >= 0
GROUP BY ALL
