SELECT *, row_number() OVER (ORDER BY severity DESC NULLS LAST, id DESC) AS position,
       ceil(position / 20)::BIGINT AS page, count(*) OVER () AS total
FROM {{bug_listing}} WHERE status = 'active' AND contains(lower(title), 'api')
