SELECT 'production_data' AS table_name, count(*) AS records FROM production_data
UNION ALL SELECT 'production_areas', count(*) FROM production_areas
UNION ALL SELECT 'production_items', count(*) FROM production_items
UNION ALL SELECT 'production_elements', count(*) FROM production_elements
UNION ALL SELECT 'production_flags', count(*) FROM production_flags
