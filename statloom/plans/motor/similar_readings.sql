-- Brute force: every test reading is compared with every training reading.
WITH usable AS (
    SELECT * FROM motor_readings WHERE COLUMNS(* EXCLUDE (run_id, measured_at)) IS NOT NULL
), scaled AS (
    SELECT reading_id, stator_yoke, name,
           coalesce((x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0), 0) AS x
    FROM usable UNPIVOT (x FOR name IN (pm, ambient, coolant, motor_speed))
    WINDOW whole AS (PARTITION BY name)
), readings AS (
    SELECT *, count(*) OVER () AS total,
           row_number() OVER (ORDER BY reading_id) <= 85 * total // 100 AS trains
    FROM scaled PIVOT (max(x) FOR name IN (pm, ambient, coolant, motor_speed))
), pairs AS (
    SELECT a.reading_id, a.stator_yoke AS actual, a.total,
           b.reading_id AS neighbour_id, b.stator_yoke AS predicted,
           sqrt(pow(a.pm - b.pm, 2) + pow(a.ambient - b.ambient, 2) + pow(a.coolant - b.coolant, 2)
                + pow(a.motor_speed - b.motor_speed, 2)) AS distance
    FROM readings AS a JOIN readings AS b ON b.trains AND NOT a.trains
)
SELECT reading_id, neighbour_id, distance,
       rank() OVER (PARTITION BY reading_id ORDER BY distance)::INTEGER AS place
FROM pairs
QUALIFY place <= 10
