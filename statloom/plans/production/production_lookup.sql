SELECT area_code, item_code,
       row_number() OVER (
           PARTITION BY area_code, item_code
           ORDER BY year, element NULLS FIRST, value NULLS FIRST, unit NULLS FIRST
       ) AS position,
       area, item, year, element, value, unit
FROM production_data
JOIN production_areas USING (area_code)
JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
WHERE area ILIKE '%Canada%' AND item ILIKE '%apple%'
