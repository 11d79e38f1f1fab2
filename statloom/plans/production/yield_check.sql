WITH latest AS (
    SELECT *
    FROM production_data JOIN production_elements USING (element_code)
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area_code, item_code, year, element, unit ORDER BY loaded_at DESC, value DESC
    ) = 1
), figures AS (
    SELECT area_code, item_code, year,
           max(value) FILTER (element = 'Yield' AND unit = 'kg/ha') AS reported_yield,
           max(value) FILTER (element = 'Production' AND unit = 't') AS production,
           max(value) FILTER (element = 'Area harvested' AND unit = 'ha') AS area_harvested
    FROM latest
    GROUP BY ALL
)
SELECT *, 1000 * production / nullif(area_harvested, 0) AS computed_yield,
       abs(computed_yield - reported_yield) < 1 AS agrees
FROM figures
WHERE reported_yield IS NOT NULL
