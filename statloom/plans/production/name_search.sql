SELECT 'item' AS dimension, item_code AS code, item AS name, count(year) AS fact_rows
FROM production_items LEFT JOIN production_data USING (item_code)
WHERE item ILIKE '%apple%'
GROUP BY ALL
UNION ALL
SELECT 'area', area_code, area, count(year)
FROM production_areas LEFT JOIN production_data USING (area_code)
WHERE area ILIKE '%Canada%'
GROUP BY ALL
