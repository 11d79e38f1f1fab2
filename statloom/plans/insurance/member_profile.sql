WITH numbers AS (
    SELECT age::DOUBLE AS age, bmi, children::DOUBLE AS children, charges,
           CASE WHEN charges > 0 THEN ln(charges) END AS log_charges
    FROM insurance_members
), levels AS (
    SELECT column_name, level
    FROM insurance_members UNPIVOT INCLUDE NULLS (level FOR column_name IN (sex, smoker, region))
)
SELECT column_name, unnest(['min', 'q1', 'median', 'mean', 'q3', 'max', 'missing']) AS statistic,
       NULL AS level,
       unnest([min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), avg(x),
               quantile_cont(x, 0.75), max(x), (SELECT count(*) FROM numbers) - count(x)]) AS result
FROM numbers UNPIVOT (x FOR column_name IN (age, bmi, children, charges, log_charges))
RIGHT JOIN (
    SELECT unnest(['age', 'bmi', 'children', 'charges', 'log_charges']) AS column_name
) USING (column_name)
GROUP BY column_name
UNION ALL
SELECT column_name, 'count', level, count(*) FROM levels WHERE level IS NOT NULL GROUP BY ALL
UNION ALL
SELECT column_name, 'missing', NULL, (SELECT count(*) FROM numbers) - count(level)
FROM levels RIGHT JOIN (SELECT unnest(['sex', 'smoker', 'region']) AS column_name) USING (column_name)
GROUP BY column_name
