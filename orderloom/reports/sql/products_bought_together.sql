-- uses: order_lines_wide
WITH basket AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines_wide WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together,
       a.n_baskets AS n_a, b.n_baskets AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (a.n_baskets * b.n_baskets) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b HAVING count(*) >= 2
