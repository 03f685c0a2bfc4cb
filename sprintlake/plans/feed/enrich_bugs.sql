SELECT b.*, p.name AS project_name, u.realname AS assignee_name,
       coalesce(s.severity_label, 'normal') AS severity_label, coalesce(s.severity_code, 3) AS severity_code
FROM bugs b JOIN {{normalize_severity}} s ON s.id = b.id
LEFT JOIN projects p ON p.id = b.project_id LEFT JOIN users u ON u.id = b.assigned_to
