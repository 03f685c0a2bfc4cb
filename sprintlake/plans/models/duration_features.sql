SELECT id AS task_id, estimate,
       CASE priority WHEN 'urgent' THEN 5 WHEN 'high' THEN 4 WHEN 'low' THEN 2 ELSE 3 END AS priority_code,
       project_id, coalesce(assigned_to, 0) AS assignee_id, consumed AS label
FROM tasks WHERE estimate > 0 AND consumed > 0
