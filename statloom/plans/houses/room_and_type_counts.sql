SELECT variable, number_level, NULL AS text_level, count(*) AS n
FROM houses UNPIVOT (number_level FOR variable IN (bathrooms, bedrooms, totalrooms))
GROUP BY variable, number_level
UNION ALL
SELECT 'usecode', NULL, usecode, count(*) FROM houses WHERE usecode IS NOT NULL GROUP BY usecode
