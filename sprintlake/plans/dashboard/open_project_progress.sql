SELECT p.id AS project_id, p.name, p.status, count(*) AS total, count(*) FILTER (t.status = 'done') AS done,
       total - done AS remaining, (2000 * done + total) // (2 * total) / 10 AS progress,
       CASE WHEN progress >= 80 THEN 3 WHEN progress >= 50 THEN 2 WHEN progress >= 20 THEN 1 ELSE 0 END AS fine_band,
       CASE WHEN progress >= 50 THEN 2 WHEN progress >= 25 THEN 1 ELSE 0 END AS coarse_band
FROM (SELECT id, name, status FROM projects WHERE status <> 'closed') p LEFT JOIN tasks t ON t.project_id = p.id
GROUP BY p.id, p.name, p.status
