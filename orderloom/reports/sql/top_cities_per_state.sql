-- uses: finite_lines
SELECT customer_state,
       (row_number() OVER (PARTITION BY customer_state ORDER BY total_revenue DESC, customer_city))::INT AS city_rank,
       customer_city, total_revenue, total_revenue / nullif(state_revenue, 0) AS state_share
FROM (SELECT customer_state, customer_city, round(sum(total_value), 2) AS total_revenue FROM finite_lines GROUP BY ALL)
JOIN (SELECT customer_state, round(sum(total_value), 2) AS state_revenue FROM finite_lines GROUP BY ALL)
    USING (customer_state)
WHERE customer_city IS NOT NULL
QUALIFY city_rank <= 3
