SELECT area_code, item_code,
       row_number() OVER (
           PARTITION BY area_code, item_code ORDER BY value NULLS FIRST, year, unit NULLS FIRST
       )::INTEGER AS place,
       area, item, year, value, unit
FROM production_data
LEFT JOIN production_areas USING (area_code)
LEFT JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
WHERE element = 'Area harvested'
QUALIFY place <= 5
