WITH numbers AS (
    SELECT * REPLACE ((lastsolddate - DATE '1970-01-01')::DOUBLE AS lastsolddate),
           lastsoldprice / nullif(finishedsqft, 0) AS price_per_square_foot
    FROM houses
), points AS (
    SELECT house_id, variable, x, zestimate AS y
    FROM numbers UNPIVOT (x FOR variable IN (
        bathrooms, bedrooms, totalrooms, finishedsqft, lastsolddate, lastsoldprice, yearbuilt,
        zipcode, price_per_square_foot
    ))
), cells AS (
    SELECT variable,
           floor(50 * (x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0)) AS i,
           floor(50 * (y - min(y) OVER plot) / nullif(max(y) OVER plot - min(y) OVER plot, 0)) AS j
    FROM points
    WHERE y IS NOT NULL
    WINDOW plot AS (PARTITION BY variable)
)
SELECT variable, least(coalesce(i, 0), 49)::INTEGER AS x_cell,
       least(coalesce(j, 0), 49)::INTEGER AS y_cell, count(*) AS n
FROM cells
GROUP BY ALL
