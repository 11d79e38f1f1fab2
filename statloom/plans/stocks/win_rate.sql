WITH endings AS (
    SELECT scenario, series_id, last(price ORDER BY step) AS final_price
    FROM daily_prices
    WHERE price IS NOT NULL
    GROUP BY scenario, series_id
)
SELECT count(*) AS n_pairs, count(*) FILTER (a.final_price > b.final_price) AS n_wins,
       count(*) FILTER (a.final_price = b.final_price) AS n_ties,
       round_even(10000 * n_wins / nullif(n_pairs, 0), 0) / 10000 AS win_rate
FROM endings AS a JOIN endings AS b USING (series_id)
WHERE a.scenario = 'A' AND b.scenario = 'B'
