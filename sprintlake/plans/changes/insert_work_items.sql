WITH creates AS MATERIALIZED (
    SELECT DISTINCT * FROM change_requests
    WHERE op = 'create' AND entity IN ('task', 'bug', 'story')
      AND seq IN (SELECT seq FROM {{apply_change_log}} WHERE outcome = 'applied')
), tops (entity, last_id) AS (
    SELECT 'task', max(id) FROM tasks UNION ALL SELECT 'bug', max(id) FROM bugs
    UNION ALL SELECT 'story', max(id) FROM stories
)
SELECT seq, entity, coalesce(last_id, 0) + row_number() OVER (PARTITION BY entity ORDER BY seq) AS id,
       body ->> if(entity = 'task', 'name', 'title') AS title,
       CASE entity WHEN 'task' THEN project_id WHEN 'bug' THEN (body ->> 'project_id')::BIGINT END AS project_id,
       CASE WHEN entity <> 'task' THEN (body ->> 'product_id')::BIGINT END AS product_id,
       (body ->> 'assigned_to')::BIGINT AS assigned_to,
       CASE entity WHEN 'task' THEN 'todo' WHEN 'bug' THEN 'active' ELSE 'draft' END AS status,
       coalesce(body ->> 'priority', if(entity = 'task', 'medium', '3')) AS priority,
       CASE WHEN entity = 'bug' THEN coalesce(body ->> 'severity', 'normal') END AS severity,
       CASE WHEN entity <> 'bug' THEN coalesce((body ->> 'estimate')::DOUBLE, 0) END AS estimate,
       CASE WHEN entity = 'task' THEN (body ->> 'deadline')::DATE END AS deadline,
       CASE WHEN entity <> 'task' THEN user_id END AS created_by, changed_at AS created_at
FROM creates JOIN tops USING (entity)
