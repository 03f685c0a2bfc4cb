WITH forms (entity, op, required, texts, integers, numbers, dates) AS (VALUES
    ('task', 'create', ['name'], ['name', 'description', 'priority'], ['assigned_to'], ['estimate'], ['deadline']),
    ('task', 'update', ['name'], ['name', 'description', 'priority', 'status'], ['assigned_to'], ['consumed'], []),
    ('task', 'delete', [], [], [], [], []),
    ('bug', 'create', ['title'], ['title', 'description', 'steps', 'severity'],
        ['product_id', 'project_id', 'priority', 'assigned_to'], [], []),
    ('bug', 'update', ['title'],
        ['title', 'description', 'steps', 'severity', 'status', 'resolved_build', 'resolution'],
        ['product_id', 'project_id', 'priority', 'assigned_to'], [], []),
    ('bug', 'delete', [], [], [], [], []),
    ('story', 'create', ['title', 'product_id'], ['title', 'description'],
        ['product_id', 'priority', 'assigned_to'], ['estimate'], []),
    ('story', 'update', ['title', 'product_id'], ['title', 'description', 'status'],
        ['product_id', 'priority', 'assigned_to'], ['estimate'], []),
    ('project', 'create', ['code', 'name'], ['code', 'name', 'description'],
        ['pm_id', 'product_id'], [], ['start_date', 'end_date']),
    ('project', 'update', ['name'], ['name', 'description', 'status'],
        ['pm_id', 'product_id'], ['progress'], ['start_date', 'end_date']),
    ('product', 'create', ['code', 'name'], ['code', 'name', 'description'], [], [], []),
    ('user', 'create', ['account', 'realname'], ['account', 'realname', 'role', 'email', 'phone'],
        ['department_id'], [], []),
    ('department', 'create', ['name'], ['name'], ['parent_id'], [], [])
), requests AS MATERIALIZED (
    SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS body,
           CASE WHEN entity = 'project' THEN project_id ELSE item_id END AS target
    FROM (SELECT DISTINCT * FROM change_requests) LEFT JOIN forms USING (entity, op)
), fields AS (
    SELECT *, json_type(body, field) AS kind, body ->> field AS content
    FROM (SELECT *, unnest(texts || integers || numbers || dates) AS field FROM requests)
), faulty AS (
    SELECT seq FROM fields
    WHERE json_type(body) IS DISTINCT FROM 'OBJECT' OR (entity = 'task' AND op = 'create' AND project_id IS NULL)
       OR CASE WHEN kind IS NULL THEN op = 'create' AND field IN required
               WHEN kind = 'NULL' THEN field IN required
               WHEN field IN texts THEN kind <> 'VARCHAR'
               WHEN field IN integers THEN kind NOT LIKE '%BIGINT'
               WHEN field IN numbers THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               ELSE TRY_CAST(content AS DATE)::VARCHAR IS DISTINCT FROM content END
), checked AS (
    SELECT *, seq NOT IN (FROM faulty) AS valid,
           CASE WHEN op = 'create' AND entity NOT IN ('task', 'bug', 'story') THEN body ->> required[1] END AS claim
    FROM requests
), ids (entity, id) AS (
    SELECT 'task', id FROM tasks UNION ALL SELECT 'bug', id FROM bugs
    UNION ALL SELECT 'story', id FROM stories UNION ALL SELECT 'project', id FROM projects
), taken (entity, claim) AS (
    SELECT 'user', account FROM users UNION ALL SELECT 'product', code FROM products
    UNION ALL SELECT 'project', code FROM projects UNION ALL SELECT 'department', name FROM departments
)
SELECT seq, entity, op,
       CASE WHEN required IS NULL THEN 'unsupported'
            WHEN op <> 'create' AND (NOT EXISTS (FROM ids WHERE entity = c.entity AND id = target)
                OR min(seq) FILTER (op = 'delete' AND required IS NOT NULL) OVER (PARTITION BY entity, target) < seq)
                THEN 'not_found'
            WHEN NOT valid THEN 'invalid'
            WHEN claim IS NOT NULL AND (EXISTS (FROM taken WHERE entity = c.entity AND claim = c.claim)
                OR min(seq) FILTER (valid) OVER (PARTITION BY entity, claim) < seq)
                THEN 'duplicate'
            ELSE 'applied' END AS outcome
FROM checked c
