WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
)
SELECT variable, x AS mode, count(*) AS n
FROM prices
GROUP BY variable, x
QUALIFY row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, x) = 1
