SELECT id AS user_id,
       (SELECT count(*) FROM tasks WHERE assigned_to = u.id AND status IN ('todo', 'doing')) AS my_tasks,
       (SELECT count(*) FROM bugs WHERE assigned_to = u.id AND status = 'active') AS my_bugs
FROM users u
