WITH messages AS MATERIALIZED (
    SELECT date_trunc('minute', sent_at) - to_minutes(unnest(range(5))) AS window_start,
           TRY_CAST(msg_value AS JSON) AS body
    FROM topic_records WHERE topic = 'tasks'
)
SELECT coalesce(CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN nullif(body ->> 'status', '') END, 'unknown')
           AS status,
       window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS message_count
FROM messages WHERE json_type(body) = 'OBJECT' GROUP BY 1, 2
