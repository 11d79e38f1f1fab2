WITH totals AS (
    SELECT area_code, item_code, element, unit, area, item, count(value) AS n,
           sum((value::DECIMAL(30, 6) * 1000000)::HUGEINT) AS millionths
    FROM production_data
    LEFT JOIN production_areas USING (area_code)
    LEFT JOIN production_items USING (item_code)
    LEFT JOIN production_elements USING (element_code)
    GROUP BY ALL
), rounded AS (
    SELECT *, sign(millionths) * ((abs(millionths) + 5000 * n) // (10000 * n)) AS cents FROM totals
)
SELECT area_code, item_code, element, unit, area, item,
       try_cast(cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(15, 2)) AS average_value
FROM rounded
