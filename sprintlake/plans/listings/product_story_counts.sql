SELECT id, name, code, description, status, created_at,
       (SELECT count(*) FROM stories WHERE product_id = p.id) AS story_count
FROM products p
