SELECT stator_yoke, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, stator_yoke) = 1 AS is_mode
FROM motor_readings
WHERE stator_yoke IS NOT NULL
GROUP BY stator_yoke
