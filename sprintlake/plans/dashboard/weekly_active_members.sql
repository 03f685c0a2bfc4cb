SELECT created_at::DATE - dayofweek(created_at)::INT AS week_start, count(*) AS activity_count,
       count(DISTINCT user_id) AS active_members
FROM activities WHERE created_at IS NOT NULL GROUP BY 1
