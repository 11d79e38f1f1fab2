WITH endings AS (
    SELECT scenario,
           CASE WHEN scenario IN ('A', 'B') THEN 120
                WHEN scenario IN ('E', 'F') THEN 200 ELSE 100 END AS start_price,
           round_even(start_price * exp(coalesce(sum(log_return), 0)), 2) AS final_price,
           round_even(ln(nullif(final_price, 0) / start_price) * 252 / max(step), 4) AS annual_yield
    FROM (SELECT DISTINCT * FROM daily_returns WHERE step >= 1)
    GROUP BY scenario, series_id
)
SELECT scenario, count(*) AS n_series, avg(annual_yield) AS mean_yield,
       quantile_cont(final_price, 0.1) AS p10, quantile_cont(final_price, 0.25) AS p25,
       quantile_cont(final_price, 0.5) AS p50, quantile_cont(final_price, 0.75) AS p75,
       quantile_cont(final_price, 0.9) AS p90,
       avg((final_price > 150)::INTEGER) AS share_above_150,
       avg((final_price < 100)::INTEGER) AS share_below_100,
       avg(greatest(final_price - 225, 0)) AS mean_payoff
FROM endings
GROUP BY scenario
