SELECT metric_key, window_start, window_end, message_count AS metric_value, metric_key || '|' || message_count AS line
FROM (
    SELECT 'TaskStatus|' || status AS metric_key, * FROM {{task_status_sliding}}
    UNION ALL SELECT 'BugSeverity|' || severity, * FROM {{bug_severity_tumbling}}
)
