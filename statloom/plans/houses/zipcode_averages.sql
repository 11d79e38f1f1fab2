SELECT zipcode, count(*) AS n_houses, avg(lastsoldprice) AS avg_soldprice,
       if(bool_or(lastsoldprice IS NULL), NULL, avg(lastsoldprice)) AS strict_avg_soldprice
FROM houses
GROUP BY zipcode
