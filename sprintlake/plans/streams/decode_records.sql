WITH messages AS MATERIALIZED (
    SELECT *, TRY_CAST(msg_value AS JSON) AS body, ['BIGINT', 'UBIGINT'] AS integers,
           integers || ['VARCHAR'] AS texts, integers || ['DOUBLE'] AS numbers
    FROM (SELECT DISTINCT * FROM topic_records WHERE topic IN ('tasks', 'bugs'))
)
SELECT topic, partition_no, offset_no, msg_key, sent_at,
       CASE WHEN json_type(body, 'id') IN integers THEN (body ->> 'id')::BIGINT END AS id,
       CASE WHEN json_type(body, 'name') IN texts THEN body ->> 'name' END AS name,
       CASE WHEN json_type(body, 'status') IN texts THEN body ->> 'status' END AS status,
       CASE WHEN json_type(body, 'priority') IN texts THEN body ->> 'priority' END AS priority,
       CASE WHEN json_type(body, 'severity') IN texts THEN body ->> 'severity' END AS severity,
       CASE WHEN json_type(body, 'project_id') IN integers THEN (body ->> 'project_id')::BIGINT END AS project_id,
       CASE WHEN json_type(body, 'assigned_to') IN integers THEN (body ->> 'assigned_to')::BIGINT END AS assigned_to,
       CASE WHEN json_type(body, 'estimate') IN numbers THEN (body ->> 'estimate')::DOUBLE END AS estimate,
       CASE WHEN json_type(body, 'consumed') IN numbers THEN (body ->> 'consumed')::DOUBLE END AS consumed,
       CASE WHEN json_type(body, 'created_at') IN texts THEN body ->> 'created_at' END AS created_at
FROM messages WHERE json_type(body) = 'OBJECT'
