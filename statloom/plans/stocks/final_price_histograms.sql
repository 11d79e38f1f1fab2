WITH endings AS (
    SELECT scenario, series_id, last(price ORDER BY step) AS final_price
    FROM daily_prices
    WHERE price IS NOT NULL
    GROUP BY scenario, series_id
), bins AS (
    SELECT grid, width, bins, unnest(generate_series(1, bins))::INTEGER AS bin
    FROM (VALUES ('wide', 50, 31), ('fine', 10, 59)) AS grids (grid, width, bins)
)
SELECT scenario, grid, bin, (bin - 1) * width AS lower_edge, bin * width AS upper_edge,
       count(*) FILTER (
           final_price >= (bin - 1) * width
           AND (final_price < bin * width OR bin = bins AND final_price = bin * width)
       ) AS n
FROM endings, bins
GROUP BY ALL
