SELECT *, row_number() OVER (ORDER BY id DESC) AS position, ceil(position / 20)::BIGINT AS page,
       count(*) OVER () AS total
FROM {{product_story_counts}}
WHERE status = 'active' AND (contains(lower(name), 'core') OR contains(lower(code), 'core'))
