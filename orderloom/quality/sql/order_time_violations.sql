-- uses: clean_orders
WITH milestone AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place, unnest(['purchased', 'approved', 'shipped', 'delivered']) AS step,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS reached
    FROM clean_orders
)
SELECT order_id, a.step AS first_step, b.step AS second_step,
       (epoch_us(a.reached) - epoch_us(b.reached)) / 1e6 AS gap_seconds
FROM milestone a JOIN milestone b USING (order_id)
WHERE a.place < b.place AND b.reached < a.reached
