-- Brute force: every test reading is compared with every training reading.
WITH usable AS (
    SELECT * FROM motor_readings WHERE COLUMNS(* EXCLUDE (run_id, measured_at)) IS NOT NULL
), scaled AS (
    SELECT reading_id, stator_yoke, name,
           coalesce((x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0), 0) AS x
    FROM usable UNPIVOT (x FOR name IN (pm, ambient, coolant, motor_speed, u_d, u_q, torque))
    WINDOW whole AS (PARTITION BY name)
), readings AS (
    SELECT *, count(*) OVER () AS total,
           row_number() OVER (ORDER BY reading_id) <= 85 * total // 100 AS trains
    FROM scaled PIVOT (max(x) FOR name IN (pm, ambient, coolant, motor_speed, u_d, u_q, torque))
), pairs AS (
    SELECT a.reading_id, a.stator_yoke AS actual, a.total, b.stator_yoke AS predicted,
           pow(a.pm - b.pm, 2) + pow(a.ambient - b.ambient, 2) + pow(a.coolant - b.coolant, 2) AS d3,
           d3 + pow(a.motor_speed - b.motor_speed, 2) AS d4,
           d4 + pow(a.u_d - b.u_d, 2) + pow(a.u_q - b.u_q, 2) + pow(a.torque - b.torque, 2) AS d7
    FROM readings AS a JOIN readings AS b ON b.trains AND NOT a.trains
), voters AS (
    SELECT *
    FROM (SELECT *, unnest([3, 4, 7]) AS predictors, unnest([d3, d4, d7]) AS squared FROM pairs)
    QUALIFY rank() OVER (PARTITION BY predictors, reading_id ORDER BY squared) <= floor(sqrt(total))
), verdicts AS (
    SELECT predictors, reading_id, actual, predicted
    FROM voters
    GROUP BY predictors, reading_id, actual, predicted
    QUALIFY row_number() OVER (
        PARTITION BY predictors, reading_id ORDER BY count(*) DESC, predicted
    ) = 1
), states AS (
    SELECT DISTINCT stator_yoke FROM usable
), grid AS (
    SELECT unnest([3, 4, 7]) AS predictors, a.stator_yoke AS actual, b.stator_yoke AS predicted
    FROM states AS a, states AS b
), cells AS (
    SELECT predictors, actual, predicted, count(reading_id) AS n
    FROM grid LEFT JOIN verdicts USING (predictors, actual, predicted)
    GROUP BY ALL
)
SELECT *, sum(n) FILTER (actual = predicted) OVER matrix / sum(n) OVER matrix AS accuracy
FROM cells
WINDOW matrix AS (PARTITION BY predictors)
