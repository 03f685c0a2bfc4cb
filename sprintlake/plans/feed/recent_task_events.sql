SELECT id AS entity_id, (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::INT AS position,
       'task' AS event_type, 'Task #' || id || ': ' || name AS title, status, created_at
FROM tasks QUALIFY position <= 50
