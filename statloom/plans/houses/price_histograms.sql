WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
), spans AS (
    SELECT variable, count(*) AS total, avg(x) AS mean, min(x) AS lowest,
           (max(x) - min(x)) / 30 AS width, unnest(range(1, 31))::INTEGER AS bin
    FROM prices
    GROUP BY variable
), bins AS (
    SELECT *, lowest + (bin - 1) * width AS lower_edge, lowest + bin * width AS upper_edge
    FROM spans
    WHERE width > 0
)
SELECT variable, bin, lower_edge, upper_edge,
       count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 30)) AS n,
       n / (total * width) AS density, mean
FROM bins JOIN prices USING (variable)
GROUP BY variable, bin, lower_edge, upper_edge, total, width, mean
