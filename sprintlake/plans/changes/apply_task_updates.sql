WITH requested AS (
    SELECT * FROM change_requests WHERE entity = 'task' AND op = 'update'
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
    SELECT item_id AS id, arg_max(changed_at, seq) AS last_change,
           arg_min(changed_at, seq) FILTER ((body ->> 'status') = 'done') AS first_done
    FROM updates GROUP BY item_id
)
SELECT id, if('name' IN given, patch ->> 'name', name) AS name,
       if('description' IN given, patch ->> 'description', description) AS description, project_id,
       if('assigned_to' IN given, (patch ->> 'assigned_to')::BIGINT, assigned_to) AS assigned_to,
       if('status' IN given, patch ->> 'status', status) AS status,
       if('priority' IN given, patch ->> 'priority', priority) AS priority, estimate,
       if('consumed' IN given, (patch ->> 'consumed')::DOUBLE, consumed) AS consumed, start_date, deadline,
       coalesce(finished_date, first_done) AS finished_date, story_id, created_at,
       coalesce(last_change, updated_at) AS updated_at
FROM tasks LEFT JOIN patches USING (id) LEFT JOIN stamps USING (id)
