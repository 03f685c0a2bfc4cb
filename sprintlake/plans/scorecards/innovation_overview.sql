SELECT DISTINCT c.project_id, total_score AS current_score, level, change AS weekly_change,
       change_percent AS weekly_change_percent
FROM {{innovation_scorecard}} c
LEFT JOIN {{score_trend}} t ON t.project_id IS NOT DISTINCT FROM c.project_id AND span_days = 7
