SELECT *
FROM (
    SELECT 'task' AS entity, id, project_id, assigned_to, status FROM tasks
    UNION ALL SELECT 'bug', id, project_id, assigned_to, status FROM bugs
) i
WHERE NOT EXISTS (FROM change_requests r WHERE op = 'delete' AND r.entity = i.entity AND item_id = i.id)
