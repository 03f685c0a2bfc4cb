SELECT p.id AS project_id, count(*) FILTER (t.status = 'todo') AS todo, count(*) FILTER (t.status = 'doing') AS doing,
       count(*) FILTER (t.status = 'done') AS done, count(*) FILTER (t.status = 'closed') AS closed
FROM projects p LEFT JOIN tasks t ON t.project_id = p.id GROUP BY p.id
