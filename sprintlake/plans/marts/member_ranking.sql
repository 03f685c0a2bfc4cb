WITH t AS (
    SELECT assigned_to, count(*)::HUGEINT AS total, count(*) FILTER (status = 'done') AS done FROM tasks GROUP BY ALL
), b AS (
    SELECT assigned_to, count(*) AS total, count(*) FILTER (status = 'resolved') AS fixed FROM bugs GROUP BY ALL
), fractions AS (
    SELECT u.id AS user_id, realname, t.total * coalesce(b.total, 1) AS denominator,
           60 * done * coalesce(b.total, 1) + 40 * coalesce(fixed, 0) * t.total AS numerator
    FROM users u LEFT JOIN t ON t.assigned_to = u.id LEFT JOIN b ON b.assigned_to = u.id
)
SELECT user_id, realname,
       coalesce((200000000 * numerator + denominator) // (2 * denominator), 0) / 100000000 AS efficiency_score,
       rank() OVER (ORDER BY efficiency_score DESC) AS efficiency_rank,
       row_number() OVER (ORDER BY efficiency_score DESC, user_id) AS position
FROM fractions
