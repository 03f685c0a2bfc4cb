WITH paced AS (
    SELECT id, coalesce(estimate, 16) AS estimate_hours,
           estimate_hours::DECIMAL(24, 8)
               * CASE priority WHEN 'urgent' THEN 0.7 WHEN 'high' THEN 0.85 WHEN 'low' THEN 1.3 ELSE 1.0 END AS hours
    FROM tasks
)
SELECT id AS task_id, estimate_hours, round(hours, 1)::DOUBLE AS predicted_hours,
       round(0.7 * hours, 1)::DOUBLE AS range_low, round(1.5 * hours, 1)::DOUBLE AS range_high, 'heuristic' AS method
FROM paced WHERE estimate_hours >= 0.5
