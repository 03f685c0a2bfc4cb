WITH calendar AS (
    SELECT id, DATE '2025-06-01' + unnest(range(30))::INT AS snapshot_day FROM projects
), totals AS (
    SELECT id AS project_id, snapshot_day,
           (SELECT count(*) FROM tasks WHERE project_id = c.id AND created_at::DATE <= snapshot_day) AS task_total,
           (SELECT count(*) FROM bugs WHERE project_id = c.id AND created_at::DATE <= snapshot_day) AS bug_total
    FROM calendar c
)
SELECT *, task_total - lag(task_total, 1, 0) OVER by_day AS task_delta,
       bug_total - lag(bug_total, 1, 0) OVER by_day AS bug_delta, task_delta <> 0 OR bug_delta <> 0 AS changed
FROM totals WINDOW by_day AS (PARTITION BY project_id ORDER BY snapshot_day)
