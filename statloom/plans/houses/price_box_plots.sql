WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
), fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER whole AS q1, quantile_cont(x, 0.5) OVER whole AS median,
           quantile_cont(x, 0.75) OVER whole AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices
    WINDOW whole AS (PARTITION BY variable)
)
SELECT variable, count(*) AS n, min(x) FILTER (inside) AS lower_whisker, q1, median, q3,
       max(x) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
