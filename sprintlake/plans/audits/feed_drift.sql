WITH messages AS MATERIALIZED (
    SELECT *, TRY_CAST(msg_value AS JSON) AS body FROM topic_records WHERE topic IN ('tasks', 'bugs')
), latest AS (
    SELECT topic, (body ->> 'id')::BIGINT AS id, sent_at AS last_sent_at,
           CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN body ->> 'status' END AS feed_status
    FROM messages WHERE json_type(body, 'id') LIKE '%BIGINT'
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
), items AS (
    SELECT 'tasks' AS topic, id, status FROM tasks UNION ALL SELECT 'bugs', id, status FROM bugs
)
SELECT l.*, status AS table_status,
       CASE WHEN i.id IS NULL THEN 'deleted' WHEN status IS DISTINCT FROM feed_status THEN 'stale'
            ELSE 'current' END AS drift
FROM latest l LEFT JOIN items i ON i.topic = l.topic AND i.id = l.id
