SELECT id, title, status, priority, estimate, product_id, assigned_to, created_at,
       row_number() OVER (PARTITION BY product_id ORDER BY priority DESC NULLS LAST, id DESC) AS position,
       ceil(position / 20)::BIGINT AS page, count(*) OVER (PARTITION BY product_id) AS total
FROM stories WHERE status = 'active'
