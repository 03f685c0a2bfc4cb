WITH messages AS MATERIALIZED (
    SELECT *, TRY_CAST(msg_value AS JSON) AS body FROM topic_records WHERE topic IN ('tasks', 'bugs')
), latest AS (
    SELECT topic, json_type(body, 'start_date') = 'VARCHAR' AS started,
           CASE WHEN json_type(body, 'project_id') LIKE '%BIGINT' THEN (body ->> 'project_id')::BIGINT END
               AS project_id,
           CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN body ->> 'status' END AS status
    FROM messages WHERE json_type(body, 'id') LIKE '%BIGINT'
    QUALIFY 1 = row_number()
        OVER (PARTITION BY topic, body ->> 'id' ORDER BY sent_at DESC, partition_no DESC, offset_no DESC)
)
SELECT project_id, count(*) FILTER (topic = 'tasks') AS task_total,
       count(*) FILTER (topic = 'tasks' AND status = 'done') AS task_done,
       count(*) FILTER (topic = 'tasks' AND status <> 'done' AND started) AS overdue_tasks,
       count(*) FILTER (topic = 'bugs') AS bug_total,
       count(*) FILTER (topic = 'bugs' AND status = 'resolved') AS bug_resolved,
       30 + (40 * task_done - 30 * overdue_tasks) / greatest(task_total, 1) + 30 * bug_resolved / greatest(bug_total, 1)
           AS health_score,
       CASE WHEN round(health_score, 8) >= 75 THEN 'low' WHEN round(health_score, 8) >= 50 THEN 'medium'
            WHEN round(health_score, 8) >= 25 THEN 'high' ELSE 'critical' END AS risk_level
FROM latest WHERE project_id IS NOT NULL GROUP BY project_id
