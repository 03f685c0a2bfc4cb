SELECT 'task_duration' AS target_label, id, name, NULL::VARCHAR AS title, estimate, priority, project_id, assigned_to,
       consumed AS target_value
FROM tasks WHERE consumed IS NOT NULL
UNION ALL
SELECT 'bug_severity', id, NULL, title, NULL, NULL, project_id, assigned_to, severity_code
FROM bugs JOIN {{normalize_severity}} USING (id)
