SELECT variable, count(x) AS n, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
       avg(x) AS mean, stddev_samp(x) AS sd
FROM motor_readings UNPIVOT (x FOR variable IN (pm, motor_speed))
RIGHT JOIN (VALUES ('pm'), ('motor_speed')) AS listed (variable) USING (variable)
GROUP BY variable
