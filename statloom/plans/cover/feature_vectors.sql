WITH codes AS (
    SELECT feature, level, count(*) AS n,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level)::INTEGER - 1 AS code
    FROM (SELECT wilderness_area, soil_type::VARCHAR AS soil_type FROM forest_cells)
    UNPIVOT (level FOR feature IN (wilderness_area, soil_type))
    GROUP BY feature, level
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS size FROM codes
), cells AS (
    SELECT *, [elevation, aspect, slope, horizontal_distance_to_hydrology,
               vertical_distance_to_hydrology, horizontal_distance_to_roadways, hillshade_9am,
               hillshade_noon, hillshade_3pm, horizontal_distance_to_firepoints]::DOUBLE[] AS measures
    FROM forest_cells
    WHERE COLUMNS(* EXCLUDE cover_type) IS NOT NULL
)
SELECT cell_id, cover_type, measures || [area.code, soil.code]::DOUBLE[] AS features_tree,
       measures || [(i = area.code)::DOUBLE FOR i IN range(area.size)]
                || [(i = soil.code)::DOUBLE FOR i IN range(soil.size)] AS features_linear
FROM cells
JOIN sized AS area ON area.feature = 'wilderness_area' AND area.level = wilderness_area
JOIN sized AS soil ON soil.feature = 'soil_type' AND soil.level = soil_type::VARCHAR
