SELECT id, title, severity, priority, status, product_id, project_id, assigned_to, resolution, created_at
FROM bugs WHERE id IN (SELECT item_id FROM change_requests WHERE entity = 'bug')
