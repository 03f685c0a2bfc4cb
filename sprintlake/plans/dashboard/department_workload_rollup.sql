WITH RECURSIVE subtree (head, id) AS (
    SELECT id, id FROM departments
    UNION SELECT head, d.id FROM subtree s JOIN departments d ON d.parent_id = s.id
)
SELECT head AS department_id, d.name, count(DISTINCT s.id) AS department_count, count(u.id) AS member_count,
       coalesce(sum(my_tasks), 0)::BIGINT AS open_tasks, coalesce(sum(my_bugs), 0)::BIGINT AS active_bugs
FROM subtree s JOIN departments d ON d.id = head
LEFT JOIN users u ON u.department_id = s.id LEFT JOIN {{open_work_by_user}} w ON w.user_id = u.id
GROUP BY head, d.name
