WITH updates AS MATERIALIZED (
    SELECT * FROM change_requests
    WHERE entity = 'project' AND op = 'update'
      AND seq IN (SELECT seq FROM {{apply_change_log}} WHERE outcome = 'applied')
), last_values AS (
    SELECT project_id AS id, field, last(body -> field ORDER BY seq) AS content
    FROM (SELECT *, unnest(json_keys(body)) AS field FROM updates) GROUP BY ALL
), patches AS (
    SELECT id, list(field) AS given, json_group_object(field, content) AS patch FROM last_values GROUP BY id
), stamps AS (
    SELECT project_id AS id, arg_max(changed_at, seq) AS last_change FROM updates GROUP BY project_id
)
SELECT id, if('name' IN given, patch ->> 'name', name) AS name, code,
       if('description' IN given, patch ->> 'description', description) AS description,
       if('start_date' IN given, (patch ->> 'start_date')::DATE, start_date) AS start_date,
       if('end_date' IN given, (patch ->> 'end_date')::DATE, end_date) AS end_date,
       if('status' IN given, patch ->> 'status', status) AS status,
       if('pm_id' IN given, (patch ->> 'pm_id')::BIGINT, pm_id) AS pm_id,
       if('product_id' IN given, (patch ->> 'product_id')::BIGINT, product_id) AS product_id,
       if('progress' IN given, (patch ->> 'progress')::DOUBLE, progress) AS progress, created_at,
       coalesce(last_change, updated_at) AS updated_at
FROM projects LEFT JOIN patches USING (id) LEFT JOIN stamps USING (id)
