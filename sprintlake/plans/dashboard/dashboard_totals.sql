SELECT (SELECT count(*) FROM projects) AS total_projects,
       (SELECT count(*) FROM tasks) AS total_tasks,
       (SELECT count(*) FROM tasks WHERE status = 'doing') AS active_tasks,
       (SELECT count(*) FROM tasks WHERE status = 'done') AS completed_tasks,
       (SELECT count(*) FROM bugs) AS total_bugs,
       (SELECT count(*) FROM bugs WHERE status = 'active') AS active_bugs,
       (SELECT count(*) FROM bugs WHERE status = 'resolved') AS resolved_bugs,
       (SELECT count(*) FROM stories) AS total_stories,
       (SELECT count(*) FROM stories WHERE status IN ('active', 'developing', 'testing')) AS active_stories,
       (SELECT count(*) FROM users) AS total_users
