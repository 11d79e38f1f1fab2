SELECT count(*) AS n,
       if(count(DISTINCT motor_speed) > 1 AND count(DISTINCT pm) > 1, corr(pm, motor_speed), NULL) AS r,
       r * r AS r2,
       if(count(DISTINCT motor_speed) > 1, regr_slope(pm, motor_speed), NULL) AS slope,
       avg(pm) - slope * avg(motor_speed) AS intercept
FROM motor_readings
WHERE pm IS NOT NULL AND motor_speed IS NOT NULL
