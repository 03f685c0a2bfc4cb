WITH messages AS MATERIALIZED (
    SELECT date_trunc('minute', sent_at) - to_minutes(unnest(range(5))) AS window_start,
           TRY_CAST(msg_value AS JSON) AS body
    FROM topic_records WHERE topic = 'bugs'
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT body ->> 'id') FILTER ((body ->> 'status') = 'active') AS bugs_found,
       count(DISTINCT body ->> 'id') FILTER ((body ->> 'status') = 'resolved') AS bugs_resolved,
       bugs_found / 5 AS found_per_minute, bugs_resolved / 5 AS resolved_per_minute
FROM messages
WHERE json_type(body, 'id') LIKE '%BIGINT' AND (body ->> 'status') IN ('active', 'resolved')
GROUP BY window_start
