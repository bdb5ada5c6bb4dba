-- uses: usable_updates
WITH stay AS (
    SELECT * FROM usable_updates WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
), transition AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER stays AS to_status,
           (epoch_us(lead(changed_at) OVER stays) - epoch_us(changed_at)) / 3600e6 AS hours
    FROM stay WINDOW stays AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT order_id) AS n_orders,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM transition WHERE to_status IS NOT NULL GROUP BY ALL
