SELECT (sum(tasks_done) OVER ())::BIGINT AS week_tasks_done, label AS last_label, tasks_done AS last_tasks_done,
       bugs_resolved AS last_bugs_resolved
FROM {{daily_throughput}} QUALIFY bucket = 6
