WITH counted AS (
    SELECT id, name,
           (SELECT count(*) FROM tasks WHERE project_id = p.id) AS task_total,
           (SELECT count(*) FROM tasks WHERE project_id = p.id AND status = 'done') AS task_done,
           (SELECT count(*) FROM bugs WHERE project_id = p.id) AS bug_total,
           (SELECT count(*) FROM bugs WHERE project_id = p.id AND status = 'resolved') AS bug_resolved
    FROM projects p
), hundredths AS (
    SELECT *, (200 * task_done + task_total) // greatest(2 * task_total, 1) AS completion,
           (200 * bug_resolved + bug_total) // greatest(2 * bug_total, 1) AS resolution
    FROM counted
)
SELECT id, name, (4 * completion + 3 * resolution + 300) / 10 AS health_score,
       CASE WHEN health_score >= 75 THEN 'low' WHEN health_score >= 50 THEN 'medium' ELSE 'high' END AS risk_level,
       task_total, task_done, completion / 100 AS completion_rate,
       bug_total, bug_resolved, resolution / 100 AS bug_resolve_rate
FROM hundredths
