SELECT 'departments' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM departments
UNION ALL SELECT 'users', count(*), min(id), max(id) FROM users
UNION ALL SELECT 'products', count(*), min(id), max(id) FROM products
UNION ALL SELECT 'stories', count(*), min(id), max(id) FROM stories
UNION ALL SELECT 'projects', count(*), min(id), max(id) FROM projects
UNION ALL SELECT 'tasks', count(*), min(id), max(id) FROM tasks
UNION ALL SELECT 'bugs', count(*), min(id), max(id) FROM bugs
UNION ALL SELECT 'activities', count(*), min(id), max(id) FROM activities
