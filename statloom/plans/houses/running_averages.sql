SELECT house_id, zipcode, count(*) OVER so_far AS n_houses,
       if(count(lastsoldprice) OVER so_far = n_houses, sum(lastsoldprice) OVER so_far, NULL)
           AS sum_soldprice,
       sum_soldprice / n_houses AS avg_soldprice,
       house_id = min(house_id) OVER (PARTITION BY zipcode) AS is_first,
       house_id = max(house_id) OVER (PARTITION BY zipcode) AS is_last
FROM houses
WINDOW so_far AS (PARTITION BY zipcode ORDER BY house_id)
