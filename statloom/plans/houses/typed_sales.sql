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
)
SELECT line_id, field[1] AS address, field[2] AS info, field[3] AS z_address,
       number[4] AS bathrooms, number[5] AS bedrooms, number[6] AS finishedsqft,
       day[7] AS lastsolddate, number[8] AS lastsoldprice, number[9] AS latitude,
       number[10] AS longitude, field[11] AS neighborhood, number[12] AS totalrooms,
       field[13] AS usecode, number[14] AS yearbuilt, number[15] AS zestimate,
       number[16] AS zipcode, number[17] AS zpid
FROM typed
