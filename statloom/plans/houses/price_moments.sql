WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
), centred AS (
    SELECT *, x - avg(x) OVER whole AS d, d / nullif(stddev_samp(x) OVER whole, 0) AS z
    FROM prices
    WINDOW whole AS (PARTITION BY variable)
)
SELECT variable, count(x) AS n, sum(x) AS total, avg(x) AS mean, sum(x * x) AS raw_ss,
       sum(d * d) AS centred_ss, var_samp(x) AS variance, stddev_samp(x) AS sd,
       sd / sqrt(n) AS std_error, 100 * sd / nullif(mean, 0) AS cv_percent,
       sum(pow(z, 3)) * n / nullif(n - 1, 0) / nullif(n - 2, 0) AS skewness,
       (sum(pow(z, 4)) * n * (n + 1) / nullif(n - 1, 0) - 3 * pow(n - 1, 2))
           / nullif(n - 2, 0) / nullif(n - 3, 0) AS kurtosis
FROM centred
RIGHT JOIN (VALUES ('lastsoldprice'), ('zestimate')) AS listed (variable) USING (variable)
GROUP BY variable
