WITH messages AS MATERIALIZED (
    SELECT time_bucket(INTERVAL 30 SECOND, sent_at) AS window_start, TRY_CAST(msg_value AS JSON) AS body
    FROM topic_records WHERE topic = 'bugs'
)
SELECT coalesce(CASE WHEN json_type(body, 'severity') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                     THEN nullif(body ->> 'severity', '') END, 'unknown') AS severity,
       window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS message_count
FROM messages WHERE json_type(body) = 'OBJECT' GROUP BY 1, 2
