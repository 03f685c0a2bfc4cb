SELECT 'tasks' AS topic, * FROM {{task_hourly}}
UNION ALL BY NAME
SELECT 'bugs' AS topic, * FROM {{bug_hourly}}
