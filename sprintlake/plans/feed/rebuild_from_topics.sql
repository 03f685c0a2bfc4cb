WITH messages AS MATERIALIZED (
    SELECT *, TRY_CAST(msg_value AS JSON) AS body, ['BIGINT', 'UBIGINT'] AS integers,
           integers || ['VARCHAR'] AS texts, integers || ['DOUBLE'] AS numbers,
           CASE topic WHEN 'bugs' THEN 'title' ELSE 'name' END AS heading
    FROM (SELECT DISTINCT * FROM topic_records WHERE topic IN ('tasks', 'bugs', 'projects'))
), identified AS (
    SELECT *, TRY_CAST(body ->> 'id' AS BIGINT) AS id
    FROM messages WHERE json_type(body) = 'OBJECT' AND json_type(body, 'id') IN integers
)
SELECT topic, id, count(*) OVER (PARTITION BY topic, id) AS message_count, sent_at AS last_sent_at,
       CASE WHEN json_type(body, heading) IN texts THEN body ->> heading END AS title,
       CASE WHEN json_type(body, 'description') IN texts THEN body ->> 'description' END AS description,
       CASE WHEN json_type(body, 'status') IN texts THEN body ->> 'status' END AS status,
       CASE WHEN topic = 'bugs' AND json_type(body, 'severity') IN texts THEN body ->> 'severity' END AS severity,
       CASE WHEN topic != 'projects' AND json_type(body, 'project_id') IN integers
            THEN TRY_CAST(body ->> 'project_id' AS BIGINT) END AS project_id,
       CASE WHEN topic != 'tasks' AND json_type(body, 'product_id') IN integers
            THEN TRY_CAST(body ->> 'product_id' AS BIGINT) END AS product_id,
       CASE WHEN topic != 'projects' AND json_type(body, 'assigned_to') IN integers
            THEN TRY_CAST(body ->> 'assigned_to' AS BIGINT) END AS assigned_to,
       CASE WHEN topic = 'tasks' AND json_type(body, 'estimate') IN numbers
            THEN (body ->> 'estimate')::DOUBLE END AS estimate,
       CASE WHEN topic = 'tasks' AND json_type(body, 'consumed') IN numbers
            THEN (body ->> 'consumed')::DOUBLE END AS consumed,
       CASE WHEN topic != 'bugs' AND (body ->> 'start_date') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN TRY_CAST(body ->> 'start_date' AS DATE) END AS start_date,
       CASE WHEN (body ->> 'created_at') SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
            THEN TRY_CAST(body ->> 'created_at' AS TIMESTAMP) END AS created_at
FROM identified WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
