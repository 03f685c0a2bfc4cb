SELECT id, (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::INT AS position,
       action, object_type, object_name, coalesce(strftime(created_at, '%m-%d %H:%M'), '') AS created_text
FROM activities QUALIFY position <= 20
