WITH latest AS (
    SELECT project_id, dimension, round(least(greatest(score, 50), 95)::DECIMAL(18, 10), 1) AS mark
    FROM dimension_scores WHERE card = 'transfer' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, dimension ORDER BY scored_at DESC, score_id DESC) = 1
), wide AS (
    SELECT project_id, max(mark) FILTER (dimension = 'tech_maturity') AS maturity,
           max(mark) FILTER (dimension = 'market_demand') AS demand,
           max(mark) FILTER (dimension = 'innovation_level') AS novelty,
           max(mark) FILTER (dimension = 'team_capability') AS team,
           max(mark) FILTER (dimension = 'resource_support') AS resources,
           round(0.25 * maturity + 0.25 * demand + 0.20 * novelty + 0.15 * team + 0.15 * resources, 1) AS total
    FROM latest GROUP BY project_id
)
SELECT project_id, maturity::DOUBLE AS tech_maturity, demand::DOUBLE AS market_demand,
       novelty::DOUBLE AS innovation_level, team::DOUBLE AS team_capability, resources::DOUBLE AS resource_support,
       total::DOUBLE AS total_score,
       CASE WHEN total >= 85 THEN 'S' WHEN total >= 75 THEN 'A' WHEN total >= 65 THEN 'B' WHEN total >= 55 THEN 'C'
            ELSE 'D' END AS potential_level,
       (2 * (total - 50))::DOUBLE AS industry_percentile,
       68.5::DOUBLE AS industry_avg, 82.0::DOUBLE AS top_20_percent, 88.5::DOUBLE AS top_10_percent
FROM wide WHERE total IS NOT NULL
