WITH items AS (
    SELECT project_id, assigned_to, created_at, consumed IS NOT NULL AS is_example FROM tasks
    UNION ALL SELECT project_id, assigned_to, created_at, true FROM bugs
)
SELECT 'project_health' AS mart, (SELECT count(*) FROM projects) AS row_count, count(*) AS item_count
FROM items WHERE project_id IN (SELECT id FROM projects)
UNION ALL
SELECT 'member_performance', (SELECT count(*) FROM users), count(*)
FROM items WHERE assigned_to IN (SELECT id FROM users)
UNION ALL
SELECT 'bug_severity_stats', count(DISTINCT (project_id, severity)), count(*) FROM bugs
UNION ALL
SELECT 'weekly_trends', count(DISTINCT (created_at::DATE - dayofweek(created_at)::INT, coalesce(project_id, 0))),
       count(*)
FROM items
UNION ALL
SELECT 'training_examples', count(*), count(*) FROM items WHERE is_example
