SELECT b.id, title, severity, priority, b.status, product_id, project_id, assigned_to, resolution, b.created_at,
       CASE WHEN assigned_to <> 0 THEN coalesce(u.realname, '') END AS assignee_name,
       CASE WHEN product_id <> 0 THEN coalesce(p.name, '') END AS product_name
FROM bugs b LEFT JOIN users u ON u.id = assigned_to LEFT JOIN products p ON p.id = product_id
