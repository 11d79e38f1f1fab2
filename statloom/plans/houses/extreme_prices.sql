WITH prices AS (
    SELECT variable, house_id, x FROM houses UNPIVOT (x FOR variable IN (lastsoldprice, zestimate))
)
SELECT variable, side,
       row_number() OVER (
           PARTITION BY variable, side ORDER BY if(side = 'low', x, -x), house_id
       )::INTEGER AS place,
       house_id, x AS value
FROM (SELECT *, unnest(['low', 'high']) AS side FROM prices)
QUALIFY place <= 5
