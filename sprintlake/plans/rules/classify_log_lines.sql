WITH pieces AS (
    SELECT id, user_id, unnest(string_split(detail, chr(10))) AS line,
           generate_subscripts(string_split(detail, chr(10)), 1)::INT AS line_no
    FROM activities WHERE action = 'built'
)
SELECT id AS activity_id, line_no, user_id,
       CASE WHEN contains(lower(line), 'error') THEN 'err' WHEN contains(lower(line), 'warn') THEN 'warn'
            ELSE 'ok' END AS level,
       left(line, 300) AS msg
FROM pieces WHERE line <> '' QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC, line_no DESC) <= 80
