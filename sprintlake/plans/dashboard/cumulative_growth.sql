WITH items AS (
    SELECT created_at FROM tasks UNION ALL SELECT created_at FROM bugs UNION ALL SELECT created_at FROM stories
)
SELECT growth_day,
       (SELECT count(*) FROM items WHERE created_at::DATE = growth_day) AS new_records,
       (SELECT count(*) FROM activities WHERE created_at::DATE = growth_day) AS new_calls,
       (SELECT count(*) FROM items WHERE created_at::DATE <= growth_day) AS data_volume,
       (SELECT count(*) FROM activities WHERE created_at::DATE <= growth_day) AS api_calls
FROM (SELECT DATE '2025-06-01' + range::INT AS growth_day FROM range(30))
