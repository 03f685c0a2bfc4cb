SELECT id, name, project_id, assigned_to, status, priority, estimate, consumed,
       row_number() OVER (ORDER BY priority DESC NULLS LAST, id DESC) AS position, count(*) OVER () AS total
FROM tasks WHERE status = 'todo' QUALIFY position BETWEEN 51 AND 100
