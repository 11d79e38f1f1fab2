WITH whole AS (
    SELECT *, (abs(lastsoldprice) * 1e6)::HUGEINT AS price, (abs(finishedsqft) * 1e6)::HUGEINT AS area
    FROM houses
), rounded AS (
    SELECT *, ((200 * price + area) // nullif(2 * area, 0))::BIGINT AS cents FROM whole
)
SELECT house_id, bathrooms, bedrooms, finishedsqft, lastsolddate, lastsoldprice, totalrooms,
       usecode, yearbuilt, zestimate, zipcode,
       lastsoldprice / nullif(finishedsqft, 0) AS price_per_square_foot,
       if(price_per_square_foot < 0 AND cents > 0, '-', '')
           || format('{:,}.{:02d}', cents // 100, cents % 100) AS price_label,
       1 AS ratio_ok
FROM rounded
