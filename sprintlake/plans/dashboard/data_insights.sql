SELECT 'task_distribution' AS section, status AS label, count(*) AS row_count FROM tasks GROUP BY status
UNION ALL SELECT 'bug_severity_distribution', severity, count(*) FROM bugs GROUP BY severity
UNION ALL SELECT 'project_status', status, count(*) FROM projects GROUP BY status
UNION ALL SELECT 'total_users', 'all', count(*) FROM users
UNION ALL SELECT 'total_products', 'all', count(*) FROM products
UNION ALL SELECT 'total_stories', 'all', count(*) FROM stories
