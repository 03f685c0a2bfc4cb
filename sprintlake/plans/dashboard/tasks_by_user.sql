SELECT u.id AS user_id, coalesce(nullif(realname, ''), '未知') AS name, count(t.id) AS total,
       count(*) FILTER (t.status = 'done') AS done
FROM users u LEFT JOIN tasks t ON t.assigned_to = u.id GROUP BY u.id, realname
