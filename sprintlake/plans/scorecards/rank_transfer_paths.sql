WITH paths (dimension, place) AS (
    VALUES ('technology_transfer', 1), ('cooperative_development', 2), ('spin_off', 3), ('licensing', 4)
), latest AS (
    SELECT * FROM dimension_scores JOIN paths USING (dimension) WHERE card = 'path' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, dimension ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT project_id, dimension AS path_type, score AS suitability,
       (row_number() OVER (PARTITION BY project_id ORDER BY score DESC, place))::INT AS position
FROM latest
