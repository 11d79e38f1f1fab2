WITH boxes AS (
    SELECT zipcode, quantile_cont(lastsoldprice, 0.25) AS q1, quantile_cont(lastsoldprice, 0.75) AS q3
    FROM houses
    GROUP BY zipcode
)
SELECT house_id, zipcode, lastsoldprice, q1, q3, if(lastsoldprice < q1, 'low', 'high') AS side
FROM houses JOIN boxes USING (zipcode)
WHERE lastsoldprice NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
