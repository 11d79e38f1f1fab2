SELECT feature, level, count(*) AS n,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level)::INTEGER - 1 AS code
FROM (SELECT wilderness_area, soil_type::VARCHAR AS soil_type FROM forest_cells)
UNPIVOT (level FOR feature IN (wilderness_area, soil_type))
GROUP BY feature, level
