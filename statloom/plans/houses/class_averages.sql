WITH pairs (category, measure, level, price) AS (
    SELECT 'zipcode', 'price_per_square_foot', zipcode, lastsoldprice / nullif(finishedsqft, 0)
    FROM houses
    UNION ALL
    SELECT 'totalrooms', 'zestimate', totalrooms, zestimate FROM houses
)
SELECT category, measure, grouping(level) = 1 AS is_total, level, count(*) AS n_rows,
       avg(price) AS avg_price
FROM pairs
WHERE level IS NOT NULL
GROUP BY category, measure, ROLLUP (level)
