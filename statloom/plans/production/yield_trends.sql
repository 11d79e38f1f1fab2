WITH lines AS (
    SELECT area_code, item_code, unit, count(*) AS n, min(year) AS first_year,
           max(year) AS last_year, avg(value) AS mean_yield,
           CASE WHEN count(DISTINCT year) > 1 THEN regr_slope(value, year) END AS slope,
           CASE WHEN count(DISTINCT year) > 1 AND count(DISTINCT value) > 1
                THEN pow(corr(value, year), 2) END AS r2
    FROM production_data JOIN production_elements USING (element_code)
    WHERE element = 'Yield' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(slope) < 1e-9, 0, slope) AS slope, if(r2 < 1e-9, 0, r2) AS r2) FROM lines
