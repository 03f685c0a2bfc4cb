SELECT u.id AS user_id, realname, count(*) AS timed_tasks, sum(estimate) AS estimated_hours,
       sum(consumed) AS spent_hours,
       round((100 * (spent_hours / estimated_hours - 1))::DECIMAL(28, 8), 1)::DOUBLE AS bias_percent,
       round((100 * sum(abs(consumed - estimate)) / estimated_hours)::DECIMAL(28, 8), 1)::DOUBLE AS error_percent,
       round((100 * avg((consumed BETWEEN 0.75 * estimate AND 1.25 * estimate)::INT))::DECIMAL(28, 8), 1)::DOUBLE
           AS met_percent
FROM users u JOIN tasks t ON t.assigned_to = u.id
WHERE status IN ('done', 'closed') AND estimate > 0 AND consumed > 0 GROUP BY u.id, realname
