WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
), ordered AS (
    SELECT variable, count(*) AS n, list(x ORDER BY x) AS xs FROM prices GROUP BY variable
), picked AS (
    SELECT variable, p,
           CASE WHEN p = 0 THEN xs[1]
                WHEN p = 100 THEN xs[n]
                WHEN n * p % 100 = 0 THEN (xs[n * p // 100] + xs[n * p // 100 + 1]) / 2
                ELSE xs[n * p // 100 + 1] END AS q
    FROM (SELECT *, unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS p FROM ordered)
)
SELECT variable, p AS "percent", q AS quantile,
       max(q) OVER whole - min(q) OVER whole AS value_range,
       max(q) FILTER (p = 75) OVER whole - max(q) FILTER (p = 25) OVER whole AS iqr
FROM picked
WINDOW whole AS (PARTITION BY variable)
