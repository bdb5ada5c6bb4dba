-- uses: scan_upload_orders
WITH seen AS (
    SELECT snapshot, order_id, order_status, [customer_id, order_status, order_purchase_timestamp] AS content
    FROM scan_upload_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, order_id
        ORDER BY customer_id, order_status NULLS LAST, order_purchase_timestamp NULLS LAST) = 1
), step AS (
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
    FROM (SELECT DISTINCT snapshot FROM seen) QUALIFY previous_snapshot IS NOT NULL
)
SELECT snapshot, order_id, previous_snapshot,
       CASE WHEN was.content IS NULL THEN 'insert' WHEN now.content IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       was.order_status AS old_status, now.order_status AS new_status
FROM (SELECT step.*, order_id, order_status, content FROM step JOIN seen ON seen.snapshot = previous_snapshot) was
FULL JOIN (SELECT * FROM step JOIN seen USING (snapshot)) now USING (snapshot, previous_snapshot, order_id)
WHERE was.content IS DISTINCT FROM now.content
