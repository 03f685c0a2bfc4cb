SELECT t.*, p.name AS project_name, u.realname AS assignee_name
FROM tasks t LEFT JOIN projects p ON p.id = t.project_id LEFT JOIN users u ON u.id = t.assigned_to
