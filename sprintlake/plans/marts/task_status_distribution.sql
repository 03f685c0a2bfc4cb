SELECT status, count(*) AS task_count FROM tasks GROUP BY status
