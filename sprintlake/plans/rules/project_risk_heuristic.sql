WITH scored AS (
    SELECT *, done_count / greatest(task_count, 1) AS completion, resolved_count / greatest(bug_count, 1) AS resolution,
           (40 * completion + 30 * resolution + greatest(0, 30 - 2 * (task_count - done_count)))::DECIMAL(18, 8)
               AS score
    FROM {{project_rollup}}
)
SELECT id AS project_id, name AS project_name, task_count AS task_total, done_count AS task_done,
       bug_count AS bug_total, resolved_count AS bug_resolved,
       round((100 * completion)::DECIMAL(18, 10), 1)::DOUBLE AS completion_rate,
       round((100 * resolution)::DECIMAL(18, 10), 1)::DOUBLE AS bug_resolve_rate,
       round(score, 1)::DOUBLE AS health_score,
       CASE WHEN score >= 75 THEN 'low' WHEN score >= 50 THEN 'medium' WHEN score >= 25 THEN 'high'
            ELSE 'critical' END AS risk_level,
       concat_ws(',', CASE WHEN completion < 0.5 THEN 'low_completion' END,
                 CASE WHEN resolution < 0.5 THEN 'low_bug_resolution' END,
                 CASE WHEN task_count - done_count > 10 THEN 'task_backlog' END,
                 CASE WHEN bug_count - resolved_count > 5 THEN 'many_unresolved_bugs' END) AS risk_factors,
       'heuristic' AS method
FROM scored
