SELECT id, name, code, description, start_date, end_date, status, pm_id, product_id, created_at, task_count,
       done_count AS task_done, (2000 * done_count + task_count) // greatest(2 * task_count, 1) / 10 AS progress
FROM {{project_rollup}}
