WITH points AS (
    SELECT motor_speed AS x, pm AS y,
           min(x) OVER () AS min_x, max(x) OVER () - min_x AS span_x,
           min(y) OVER () AS min_y, max(y) OVER () - min_y AS span_y,
           regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept
    FROM motor_readings
    WHERE motor_speed IS NOT NULL AND pm IS NOT NULL
), cells AS (
    SELECT least(coalesce(floor(50 * (x - min_x) / nullif(span_x, 0)), 0), 49)::INTEGER AS x_cell,
           least(coalesce(floor(50 * (y - min_y) / nullif(span_y, 0)), 0), 49)::INTEGER AS y_cell,
           min_x + (x_cell + 0.5) * span_x / 50 AS x_mid,
           min_y + (y_cell + 0.5) * span_y / 50 AS y_mid,
           CASE WHEN span_x > 0 THEN intercept + slope * x_mid END AS trend_pm
    FROM points
)
SELECT x_cell, y_cell, x_mid, y_mid, count(*) AS n, trend_pm FROM cells GROUP BY ALL
