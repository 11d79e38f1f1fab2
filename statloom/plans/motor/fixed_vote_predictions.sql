-- Brute force: every test reading is compared with every training reading.
WITH usable AS (
    SELECT * FROM motor_readings WHERE COLUMNS(* EXCLUDE (run_id, measured_at)) IS NOT NULL
), scaled AS (
    SELECT reading_id, stator_yoke, name,
           coalesce((x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0), 0) AS x
    FROM usable UNPIVOT (x FOR name IN (pm, ambient, coolant, motor_speed, u_d, u_q, torque))
    WINDOW whole AS (PARTITION BY name)
), readings AS (
    SELECT reading_id, stator_yoke, [pm, ambient, coolant, motor_speed, u_d, u_q, torque] AS point,
           row_number() OVER (ORDER BY reading_id) <= 85 * count(*) OVER () // 100 AS trains
    FROM scaled PIVOT (max(x) FOR name IN (pm, ambient, coolant, motor_speed, u_d, u_q, torque))
), voters AS (
    SELECT predictors, a.reading_id, a.stator_yoke AS actual, b.stator_yoke AS predicted,
           list_distance(a.point[:predictors], b.point[:predictors]) AS distance
    FROM readings AS a JOIN readings AS b ON b.trains AND NOT a.trains,
         (VALUES (3), (4), (7)) AS sets (predictors)
    QUALIFY rank() OVER (PARTITION BY predictors, a.reading_id ORDER BY distance) <= 100
)
SELECT predictors, reading_id, actual, predicted, count(*) AS votes,
       (sum(count(*)) OVER reading)::BIGINT AS neighbours, max(max(distance)) OVER reading AS radius
FROM voters
GROUP BY predictors, reading_id, actual, predicted
WINDOW reading AS (PARTITION BY predictors, reading_id)
QUALIFY row_number() OVER (PARTITION BY predictors, reading_id ORDER BY count(*) DESC, predicted) = 1
