SELECT member_id, if(row_number() OVER drawn <= 7 * count(*) OVER () // 10, 'train', 'test') AS split
FROM insurance_members
WINDOW drawn AS (ORDER BY md5('1:' || member_id), member_id)
