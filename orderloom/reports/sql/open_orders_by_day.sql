-- uses: clean_orders, clean_customers
SELECT customer_state, backlog_date, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < backlog_date) AS overdue_orders
FROM (SELECT customer_state, order_estimated_delivery_date,
             unnest(range(order_purchase_timestamp::DATE, order_delivered_customer_date::DATE, INTERVAL 1 DAY))::DATE
                 AS backlog_date
      FROM clean_orders JOIN clean_customers USING (customer_id) WHERE is_delivered)
GROUP BY ALL
