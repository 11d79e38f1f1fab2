WITH coded AS (
    SELECT *, dense_rank() OVER (ORDER BY sex)::INTEGER AS sex_code,
           dense_rank() OVER (ORDER BY smoker)::INTEGER AS smoker_code,
           dense_rank() OVER (ORDER BY region)::INTEGER AS region_code,
           count(DISTINCT sex) OVER () AS sexes, count(DISTINCT smoker) OVER () AS smokers,
           count(DISTINCT region) OVER () AS regions
    FROM (SELECT * FROM insurance_members WHERE COLUMNS(*) IS NOT NULL)
    WHERE charges > 0
)
SELECT member_id, ln(charges) AS log_charges, sex_code, smoker_code, region_code,
       [age::DOUBLE] || [(i = sex_code)::DOUBLE FOR i IN generate_series(2, sexes)]
           || [bmi, children] || [(i = smoker_code)::DOUBLE FOR i IN generate_series(2, smokers)]
           || [(i = region_code)::DOUBLE FOR i IN generate_series(2, regions)] AS features
FROM coded
