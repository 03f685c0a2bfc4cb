WITH messages AS MATERIALIZED (
    SELECT *, TRY_CAST(msg_value AS JSON) AS body FROM topic_records WHERE topic = 'tasks'
), steps AS (
    SELECT sent_at, body ->> 'status' AS to_status,
           lag(to_status) OVER (PARTITION BY body ->> 'id' ORDER BY sent_at, partition_no, offset_no) AS from_status
    FROM messages WHERE json_type(body, 'id') LIKE '%BIGINT' AND json_type(body, 'status') = 'VARCHAR'
)
SELECT date_trunc('hour', sent_at) AS hour, from_status, to_status, count(*) AS transition_count
FROM steps WHERE from_status <> to_status GROUP BY ALL
