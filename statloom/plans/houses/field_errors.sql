WITH tokens AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw
    FROM house_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
), texts AS (
    SELECT *, [
        nullif(trim(
            if(t LIKE '"%', replace(regexp_extract(t, '^"((?:[^"]|"")*)', 1), '""', '"'), t), ' '
        ), '') FOR t IN raw
    ] AS field
    FROM tokens
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END FOR t IN field] AS number,
           [CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') AND t NOT LIKE '%0000'
                 THEN try_strptime(t, '%m/%d/%Y')::DATE END FOR t IN field] AS day
    FROM texts
), cells AS (
    SELECT *, unnest([4, 5, 6, 7, 8, 9, 10, 12, 14, 15, 16, 17]) AS i,
           unnest(['bathrooms', 'bedrooms', 'finishedsqft', 'lastsolddate', 'lastsoldprice',
                   'latitude', 'longitude', 'totalrooms', 'yearbuilt', 'zestimate', 'zipcode',
                   'zpid']) AS column_name
    FROM typed
), judged AS (
    SELECT *, field[i] IS NOT NULL AND if(i = 7, day[i] IS NULL, number[i] IS NULL) AS is_invalid
    FROM cells
)
SELECT file_name, column_name, count(*) AS n_lines, count(*) - count(field[i]) AS n_missing,
       count(*) FILTER (is_invalid) AS n_invalid,
       min(line_no) FILTER (is_invalid) AS first_invalid_line
FROM judged
GROUP BY ALL
