WITH endings AS (
    SELECT scenario, series_id, last(price ORDER BY step) AS final_price
    FROM daily_prices
    WHERE price IS NOT NULL
    GROUP BY scenario, series_id
)
SELECT scenario, count(*) AS n_series, count(*) FILTER (final_price > 150) AS n_above,
       count(*) FILTER (final_price < 100) AS n_below,
       round_even(10000 * n_above / n_series, 0) / 10000 AS share_above,
       round_even(10000 * n_below / n_series, 0) / 10000 AS share_below
FROM endings
GROUP BY scenario
