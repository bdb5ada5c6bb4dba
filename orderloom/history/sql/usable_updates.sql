-- The updates that name their order, customer and time, each once.
SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND changed_at IS NOT NULL
