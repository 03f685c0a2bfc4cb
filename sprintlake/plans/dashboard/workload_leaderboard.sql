SELECT u.id AS user_id, realname, count(*) AS total, (row_number() OVER (ORDER BY count(*) DESC, u.id))::INT AS position
FROM users u JOIN tasks t ON t.assigned_to = u.id GROUP BY u.id, realname QUALIFY position <= 20
