SELECT row_number() OVER (
           ORDER BY year, element NULLS FIRST, value NULLS FIRST, unit NULLS FIRST
       ) AS position,
       area, item, year, element, value, unit
FROM production_data
LEFT JOIN production_areas USING (area_code)
LEFT JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
WHERE area_code = 33 AND item_code = 515
