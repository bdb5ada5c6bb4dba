-- The order lines whose total can be added up.
-- uses: order_lines_wide
SELECT *, order_purchase_timestamp AS bought_at FROM order_lines_wide WHERE isfinite(total_value)
