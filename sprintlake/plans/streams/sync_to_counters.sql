SELECT 'tasks' AS topic, date_trunc('hour', coalesce(created_at, TIMESTAMP '2025-06-30 12:00:00')) AS hour,
       project_id, count(*) AS total_count, count(*) FILTER (status = 'done') AS done_count,
       count(*) FILTER (priority IN ('1', '2', 'urgent', 'high')) AS high_priority_count,
       NULL::BIGINT AS resolved_count, NULL::BIGINT AS serious_count
FROM tasks GROUP BY 2, 3
UNION ALL
SELECT 'bugs', date_trunc('hour', coalesce(created_at, TIMESTAMP '2025-06-30 12:00:00')), coalesce(project_id, 0),
       count(*), NULL, NULL, count(*) FILTER (status = 'resolved'),
       count(*) FILTER (severity IN ('1', '2', 'fatal', 'critical', 'serious', 'major'))
FROM bugs GROUP BY 2, 3
