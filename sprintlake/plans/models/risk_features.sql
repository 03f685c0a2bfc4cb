WITH rated AS (
    SELECT id AS project_id, task_count AS task_total, done_count AS task_done, bug_count AS bug_total,
           resolved_count AS bug_resolved, done_count / greatest(task_count, 1) AS completion_rate,
           resolved_count / greatest(bug_count, 1) AS bug_resolve_rate,
           3 - floor(round(40 * completion_rate + 30 * bug_resolve_rate, 8) / 25)::INT AS label
    FROM {{project_rollup}} WHERE task_count > 0 OR bug_count > 0
)
SELECT * EXCLUDE (label), ['low', 'medium', 'high', 'critical'][label + 1] AS risk_level, label FROM rated
