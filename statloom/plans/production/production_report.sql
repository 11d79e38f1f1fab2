SELECT area, item, year,
       sum(value) FILTER (element = 'Area harvested') AS area_harvested,
       sum(value) FILTER (element = 'Production') AS production,
       sum(value) FILTER (element = 'Yield') AS yield_value
FROM production_data
LEFT JOIN production_areas USING (area_code)
LEFT JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
WHERE area_code = 33 AND item_code = 515
GROUP BY ALL
