SELECT production_data.*, area, item, element
FROM production_data
LEFT JOIN production_areas USING (area_code)
LEFT JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
