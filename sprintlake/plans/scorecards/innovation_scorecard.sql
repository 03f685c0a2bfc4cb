WITH weights (dimension, weight) AS (VALUES
    ('tech_complexity', 0.25), ('rd_activity', 0.20), ('quality_level', 0.20),
    ('efficiency', 0.15), ('team_capability', 0.10), ('achievement_value', 0.10)
), latest AS (
    SELECT project_id, dimension, weight, round(least(greatest(score, 60), 100)::DECIMAL(18, 10), 1) AS mark
    FROM dimension_scores JOIN weights USING (dimension) WHERE card = 'innovation' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, dimension ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT project_id, dimension, mark::DOUBLE AS score, weight::DOUBLE AS weight,
       round(mark * weight, 2)::DOUBLE AS weighted_score,
       round(sum(mark * weight) OVER (PARTITION BY project_id), 1)::DOUBLE AS total_score,
       CASE WHEN total_score >= 90 THEN 'leading' WHEN total_score >= 80 THEN 'excellent'
            WHEN total_score >= 70 THEN 'growing' ELSE 'basic' END AS level
FROM latest QUALIFY count(*) OVER (PARTITION BY project_id) = 6
