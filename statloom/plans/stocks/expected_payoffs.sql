WITH endings AS (
    SELECT scenario, series_id, last(price ORDER BY step) AS final_price
    FROM daily_prices
    WHERE price IS NOT NULL
    GROUP BY scenario, series_id
)
SELECT scenario, count(*) AS n_series, count(*) FILTER (final_price > 225) AS n_in_money,
       avg(greatest(final_price - 225, 0)) AS mean_payoff
FROM endings
GROUP BY scenario
