WITH work AS (
    SELECT project_id, count(*) AS total, (2000 * count_if(finished) + total) // (2 * total) AS finished_tenths,
           count(*) FILTER (NOT finished AND overdue > 0) AS late, max(overdue) FILTER (NOT finished) AS worst
    FROM (
        SELECT project_id, coalesce(status IN ('done', 'closed'), false) AS finished,
               DATE '2025-06-30' - deadline AS overdue
        FROM tasks
    ) GROUP BY project_id
), calendar AS (
    SELECT id, name, end_date - start_date AS planned,
           least(greatest(DATE '2025-06-30' - start_date, 0), planned) AS used,
           CASE WHEN planned > 0 THEN (2000 * used + planned) // (2 * planned) END AS elapsed_tenths
    FROM projects WHERE coalesce(status, '') NOT IN ('done', 'closed')
)
SELECT id AS project_id, name, elapsed_tenths / 10 AS elapsed_percent, finished_tenths / 10 AS finished_percent,
       (finished_tenths - elapsed_tenths) / 10 AS variance_points, coalesce(total, 0) AS task_total,
       coalesce(late, 0) AS late_tasks, greatest(worst, 0)::INT AS most_days_late
FROM calendar LEFT JOIN work ON project_id = id
