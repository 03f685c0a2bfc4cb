SELECT date_trunc('month', created_at)::DATE AS month_start, coalesce(project_id, 0) AS project_id,
       count(*) FILTER (is_task) AS tasks_created, count(*) FILTER (is_task AND status = 'done') AS tasks_done,
       count(*) FILTER (NOT is_task) AS bugs_found,
       count(*) FILTER (NOT is_task AND status = 'resolved') AS bugs_resolved
FROM (
    SELECT true AS is_task, project_id, status, created_at FROM tasks
    UNION ALL SELECT false, project_id, status, created_at FROM bugs
) GROUP BY 1, 2
