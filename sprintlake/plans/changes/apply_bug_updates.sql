WITH requested AS (
    SELECT * FROM change_requests WHERE entity = 'bug' AND op = 'update'
), updates AS MATERIALIZED (
    -- Decided as a log of updates alone, since deletes play no part here.
    WITH change_requests AS (FROM requested)
    SELECT * FROM requested WHERE seq IN (SELECT seq FROM {{apply_change_log}} WHERE outcome = 'applied')
), last_values AS (
    SELECT item_id AS id, field, last(body -> field ORDER BY seq) AS content
    FROM (SELECT *, unnest(json_keys(body)) AS field FROM updates) GROUP BY ALL
), patches AS (
    SELECT id, list(field) AS given, json_group_object(field, content) AS patch FROM last_values GROUP BY id
), stamps AS (
    SELECT item_id AS id, arg_min(changed_at, seq) FILTER ((body ->> 'status') = 'resolved') AS first_resolved,
           arg_min(changed_at, seq) FILTER ((body ->> 'status') = 'closed') AS first_closed
    FROM updates GROUP BY item_id
)
SELECT id, if('title' IN given, patch ->> 'title', title) AS title,
       if('description' IN given, patch ->> 'description', description) AS description,
       if('steps' IN given, patch ->> 'steps', steps) AS steps,
       if('product_id' IN given, (patch ->> 'product_id')::BIGINT, product_id) AS product_id,
       if('project_id' IN given, (patch ->> 'project_id')::BIGINT, project_id) AS project_id,
       if('severity' IN given, patch ->> 'severity', severity) AS severity,
       if('priority' IN given, (patch ->> 'priority')::INT, priority) AS priority,
       if('status' IN given, patch ->> 'status', status) AS status,
       if('assigned_to' IN given, (patch ->> 'assigned_to')::BIGINT, assigned_to) AS assigned_to, created_by,
       if('resolved_build' IN given, patch ->> 'resolved_build', resolved_build) AS resolved_build,
       if('resolution' IN given, patch ->> 'resolution', resolution) AS resolution, created_at,
       coalesce(resolved_at, first_resolved) AS resolved_at, coalesce(closed_at, first_closed) AS closed_at
FROM bugs LEFT JOIN patches USING (id) LEFT JOIN stamps USING (id)
