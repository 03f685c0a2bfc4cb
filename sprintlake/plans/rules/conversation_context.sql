WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY conv_id) AS messages,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)
               - greatest(messages - 10, 0) AS place
    FROM conversations
)
SELECT conv_id, place::INT AS position, role, text AS content FROM numbered WHERE place >= 1
UNION ALL
SELECT conv_id, 0, 'system',
       'You assist a software delivery team.' || chr(10) || printf('{"conv_id":%d,"messages":%d}', conv_id, count(*))
FROM conversations GROUP BY conv_id
