-- uses: revenue_by_city
SELECT * FROM revenue_by_city ORDER BY total_revenue DESC, customer_city NULLS LAST LIMIT 10
