SELECT *, row_number() OVER (ORDER BY id DESC) AS position, ceil(position / 20)::BIGINT AS page,
       count(*) OVER () AS total
FROM {{project_task_progress}} WHERE status = 'doing' AND contains(lower(name), 'core')
