WITH daily AS (
    SELECT scenario, series_id,
           CASE WHEN lag(step) OVER days = step - 1 AND price > 0 AND lag(price) OVER days > 0
                THEN ln(price / lag(price) OVER days) END AS log_return
    FROM (SELECT scenario, series_id, step, max(price) AS price FROM daily_prices GROUP BY ALL)
    WINDOW days AS (PARTITION BY scenario, series_id ORDER BY step)
)
SELECT scenario, series_id, count(log_return) AS n_returns,
       round_even(252 * avg(log_return), 4) AS annual_rate,
       round_even(sqrt(252) * stddev_samp(log_return), 4) AS volatility
FROM daily
GROUP BY ALL
