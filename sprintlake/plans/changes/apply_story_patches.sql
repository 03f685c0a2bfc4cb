WITH updates AS MATERIALIZED (
    SELECT * FROM change_requests
    WHERE entity = 'story' AND op = 'update' AND seq IN (SELECT seq FROM {{apply_change_log}} WHERE outcome = 'applied')
), last_values AS (
    SELECT item_id AS id, field, last(body -> field ORDER BY seq) AS content
    FROM (SELECT *, unnest(json_keys(body)) AS field FROM updates) GROUP BY ALL
), patches AS (
    SELECT id, list(field) AS given, json_group_object(field, content) AS patch FROM last_values GROUP BY id
), stamps AS (
    SELECT item_id AS id, arg_max(changed_at, seq) AS last_change FROM updates GROUP BY item_id
)
SELECT id, if('title' IN given, patch ->> 'title', title) AS title,
       if('description' IN given, patch ->> 'description', description) AS description,
       if('product_id' IN given, (patch ->> 'product_id')::BIGINT, product_id) AS product_id,
       if('status' IN given, patch ->> 'status', status) AS status,
       if('priority' IN given, (patch ->> 'priority')::INT, priority) AS priority,
       if('estimate' IN given, (patch ->> 'estimate')::DOUBLE, estimate) AS estimate, created_by,
       if('assigned_to' IN given, (patch ->> 'assigned_to')::BIGINT, assigned_to) AS assigned_to, created_at,
       coalesce(last_change, updated_at) AS updated_at
FROM stories LEFT JOIN patches USING (id) LEFT JOIN stamps USING (id)
