SELECT reading_id, row_number() OVER arrival AS position,
       if(row_number() OVER arrival <= 85 * count(*) OVER () // 100, 'train', 'test') AS split
FROM motor_readings
WINDOW arrival AS (ORDER BY reading_id)
