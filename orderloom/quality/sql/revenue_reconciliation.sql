-- uses: item_outcomes
SELECT purchase_month, outcome, count(*) AS n_rows, count(*) FILTER (isfinite(cost)) AS priced_rows,
       coalesce(round(sum(cost) FILTER (isfinite(cost)), 2), 0) AS price_sum
FROM (SELECT *, @amount(price) AS cost FROM item_outcomes)
GROUP BY ALL
