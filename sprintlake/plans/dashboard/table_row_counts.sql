SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'bugs', count(*) FROM bugs
