SELECT * FROM {{apply_task_updates}} t
WHERE NOT EXISTS (FROM change_requests WHERE entity = 'task' AND op = 'delete' AND item_id = t.id)
