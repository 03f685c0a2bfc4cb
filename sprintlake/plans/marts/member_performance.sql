WITH t AS (
    SELECT assigned_to, count(*) AS tasks_total, count(*) FILTER (status = 'done') AS tasks_done,
           avg(estimate) AS avg_estimate, avg(consumed) AS avg_consumed
    FROM tasks GROUP BY ALL
), b AS (
    SELECT assigned_to, count(*) AS bugs_assigned, count(*) FILTER (status = 'resolved') AS bugs_fixed
    FROM bugs GROUP BY ALL
)
SELECT u.id AS user_id, realname, tasks_total, tasks_done, bugs_fixed, bugs_assigned, avg_estimate, avg_consumed,
       coalesce(60 * tasks_done / tasks_total + coalesce(40 * bugs_fixed / bugs_assigned, 0), 0) AS efficiency_score,
       DATE '2025-06-30' AS updated_at
FROM users u LEFT JOIN t ON t.assigned_to = u.id LEFT JOIN b ON b.assigned_to = u.id
