WITH calls (call_no, area, item) AS (
    VALUES (1, 'Tavrixo', 'Lurkes berries'),
           (2, 'Pelruv Isles', 'Ondsyl cane'),
           (3, 'All Lands', 'Mavnor oxen')
)
SELECT call_no, area, item, year, element, value, unit
FROM production_data
LEFT JOIN production_areas USING (area_code)
LEFT JOIN production_items USING (item_code)
LEFT JOIN production_elements USING (element_code)
JOIN calls USING (area, item)
