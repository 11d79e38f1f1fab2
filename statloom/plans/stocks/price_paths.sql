WITH days AS (
    SELECT scenario, series_id, step, coalesce(log_return, 0) AS gain FROM daily_returns WHERE step >= 1
    UNION
    SELECT scenario, series_id, 0, 0 FROM daily_returns WHERE step >= 1
)
SELECT scenario, series_id, step,
       sum(gain) OVER (PARTITION BY scenario, series_id ORDER BY step) AS cumulative_return,
       exp(cumulative_return) AS growth,
       round_even(growth * CASE WHEN scenario IN ('A', 'B') THEN 120
                                WHEN scenario IN ('E', 'F') THEN 200 ELSE 100 END, 2) AS price
FROM days
