WITH failures (check_name, failing_rows) AS (
    SELECT 'unknown_area', count(*)
    FROM production_data ANTI JOIN production_areas USING (area_code)
    UNION ALL
    SELECT 'unknown_item', count(*)
    FROM production_data ANTI JOIN production_items USING (item_code)
    UNION ALL
    SELECT 'unknown_element', count(*)
    FROM production_data ANTI JOIN production_elements USING (element_code)
    UNION ALL
    SELECT 'unknown_flag', count(flag)
    FROM production_data ANTI JOIN production_flags USING (flag)
    UNION ALL
    SELECT 'null_value', count(*) - count(value) FROM production_data
    UNION ALL
    SELECT 'extra_copy', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM production_data))
    FROM production_data
    UNION ALL
    SELECT 'conflicting_value', coalesce(sum(n), 0)::BIGINT
    FROM (
        SELECT count(*) AS n
        FROM production_data
        GROUP BY area_code, item_code, element_code, year
        HAVING count(DISTINCT value) > 1
    )
)
SELECT *, (SELECT count(*) FROM production_data) AS total_rows FROM failures
