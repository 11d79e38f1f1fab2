WITH endings AS (
    SELECT scenario, series_id, max(step) - min(step) AS days,
           first(price ORDER BY step) AS first_price, last(price ORDER BY step) AS final_price,
           CASE WHEN days > 0 AND first_price > 0 AND final_price > 0
                THEN round_even(ln(final_price / first_price) * 252 / days, 4) END AS annual_yield
    FROM daily_prices
    WHERE price IS NOT NULL
    GROUP BY scenario, series_id
)
SELECT scenario, count(*) AS n_series, count(annual_yield) AS n_yields,
       avg(annual_yield) AS mean_yield,
       quantile_cont(final_price, 0.1) AS p10, quantile_cont(final_price, 0.25) AS p25,
       quantile_cont(final_price, 0.5) AS p50, quantile_cont(final_price, 0.75) AS p75,
       quantile_cont(final_price, 0.9) AS p90
FROM endings
GROUP BY scenario
