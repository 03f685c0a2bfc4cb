SELECT u.id, account, realname, role, email, phone, department_id, avatar_color, created_at,
       CASE WHEN department_id <> 0 THEN coalesce(d.name, '') END AS department_name
FROM users u LEFT JOIN departments d ON d.id = department_id
