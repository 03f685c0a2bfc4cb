SELECT project_id, severity, count(*) AS bug_count, count(*) FILTER (status = 'resolved') AS resolved_count,
       avg(epoch_us(resolved_at) - epoch_us(created_at)) / 3600e6 AS avg_resolve_hours
FROM bugs GROUP BY project_id, severity
