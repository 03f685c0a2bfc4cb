WITH weights (dimension, weight) AS (VALUES
    ('tech_complexity', 0.25), ('rd_activity', 0.20), ('quality_level', 0.20),
    ('efficiency', 0.15), ('team_capability', 0.10), ('achievement_value', 0.10)
), latest AS (
    SELECT project_id, scored_at::DATE AS day,
           weight * round(least(greatest(score, 60), 100)::DECIMAL(18, 10), 1) AS points
    FROM dimension_scores JOIN weights USING (dimension) WHERE card = 'innovation' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, day, dimension ORDER BY scored_at DESC, score_id DESC) = 1
), indexed AS (
    SELECT project_id, day, round(10 * sum(points))::BIGINT AS tenths FROM latest GROUP BY ALL HAVING count(*) = 6
), spans AS (
    SELECT project_id, span_days, count(*) AS days_scored,
           arg_min(tenths, day) AS oldest, arg_max(tenths, day) AS newest
    FROM (SELECT *, unnest([7, 30]) AS span_days FROM indexed)
    WHERE day > DATE '2025-06-30' - span_days AND day <= DATE '2025-06-30' GROUP BY ALL
)
SELECT project_id, span_days, days_scored, newest / 10 AS current_score, (newest - oldest) / 10 AS change,
       sign(newest - oldest) * ((2000 * abs(newest - oldest) + oldest) // (2 * oldest)) / 10 AS change_percent
FROM spans
