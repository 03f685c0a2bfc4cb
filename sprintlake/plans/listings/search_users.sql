SELECT *, row_number() OVER (ORDER BY id) AS position, ceil(position / 50)::BIGINT AS page, count(*) OVER () AS total
FROM {{user_directory}} WHERE role = 'dev' AND (contains(lower(realname), 'an') OR contains(lower(account), 'an'))
