SELECT t.id, t.name, project_id, assigned_to, t.status, priority, estimate, consumed, t.start_date, deadline,
       finished_date, t.created_at, coalesce(p.name, '') AS project_name,
       CASE WHEN assigned_to <> 0 THEN coalesce(u.realname, '') END AS assignee_name,
       row_number() OVER (PARTITION BY project_id ORDER BY priority DESC NULLS LAST, t.id DESC) AS position,
       ceil(position / 50)::BIGINT AS page, count(*) OVER (PARTITION BY project_id) AS total
FROM tasks t LEFT JOIN projects p ON p.id = project_id LEFT JOIN users u ON u.id = assigned_to
WHERE t.status = 'done' AND contains(t.name, 'API')
