WITH t AS (
    SELECT project_id, count(*) AS task_total, count(*) FILTER (status = 'done') AS task_done,
           count(*) FILTER (start_date IS NOT NULL AND status <> 'done') AS overdue_tasks
    FROM tasks GROUP BY ALL
), b AS (
    SELECT project_id, count(*) AS bug_total, count(*) FILTER (status = 'resolved') AS bug_resolved
    FROM bugs GROUP BY ALL
)
SELECT p.id AS project_id, p.name AS project_name, task_total, task_done, bug_total, bug_resolved, overdue_tasks,
       coalesce(task_done / task_total, 0) AS completion_rate,
       coalesce(bug_resolved / bug_total, 0) AS bug_resolve_rate,
       coalesce(100 * overdue_tasks / task_total, 0) AS overdue_penalty,
       40 * completion_rate + 30 * bug_resolve_rate + 0.3 * (100 - overdue_penalty) AS health_score,
       CASE WHEN round(health_score, 8) >= 75 THEN 'low' WHEN round(health_score, 8) >= 50 THEN 'medium'
            WHEN round(health_score, 8) >= 25 THEN 'high' ELSE 'critical' END AS risk_level,
       DATE '2025-06-30' AS updated_at
FROM projects p LEFT JOIN t ON t.project_id = p.id LEFT JOIN b ON b.project_id = p.id
