WITH span AS (
    SELECT count(pm) AS total, avg(pm) AS mean_pm, min(pm) AS lowest,
           (max(pm) - min(pm)) / 30 AS width, unnest(range(1, 31))::INTEGER AS bin
    FROM motor_readings
), bins AS (
    SELECT *, lowest + (bin - 1) * width AS lower_edge, lowest + bin * width AS upper_edge
    FROM span
    WHERE width > 0
)
SELECT bin, lower_edge, upper_edge, count(pm) AS n, n / (total * width) AS density, mean_pm
FROM bins LEFT JOIN motor_readings ON pm >= lower_edge AND (pm < upper_edge OR bin = 30)
GROUP BY bin, lower_edge, upper_edge, total, width, mean_pm
