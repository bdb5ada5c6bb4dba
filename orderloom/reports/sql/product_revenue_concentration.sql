-- uses: finite_lines
SELECT *, row_number() OVER ranking AS revenue_rank,
       sum(total_revenue) OVER ranking / sum(total_revenue) OVER () AS cumulative_share
FROM (SELECT product_id, count(*) AS n_items, round(sum(total_value), 2) AS total_revenue
      FROM finite_lines WHERE product_id IS NOT NULL GROUP BY ALL)
WHERE total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, product_id)
