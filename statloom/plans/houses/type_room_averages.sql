SELECT usecode, totalrooms, bedrooms, count(*) AS n_houses, avg(lastsoldprice) AS avg_soldprice,
       if(bool_or(lastsoldprice IS NULL), NULL, avg(lastsoldprice)) AS strict_avg_soldprice,
       row_number() OVER (
           ORDER BY usecode NULLS FIRST, totalrooms DESC NULLS LAST, bedrooms NULLS FIRST
       ) AS position
FROM houses
GROUP BY usecode, totalrooms, bedrooms
