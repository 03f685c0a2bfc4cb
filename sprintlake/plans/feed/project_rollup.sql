SELECT p.*,
       (SELECT count(*) FROM tasks WHERE project_id = p.id) AS task_count,
       (SELECT count(*) FROM tasks WHERE project_id = p.id AND status = 'done') AS done_count,
       (SELECT count(*) FROM bugs WHERE project_id = p.id) AS bug_count,
       (SELECT count(*) FROM bugs WHERE project_id = p.id AND status = 'resolved') AS resolved_count
FROM projects p
