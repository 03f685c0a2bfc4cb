WITH predictions AS (
    SELECT 'duration_rule' AS predictor, consumed AS label,
           estimate * CASE priority WHEN 'urgent' THEN 0.7 WHEN 'high' THEN 0.85 WHEN 'low' THEN 1.3 ELSE 1 END AS guess
    FROM tasks WHERE estimate > 0 AND consumed > 0
    UNION ALL
    SELECT 'sales_rule', total_amount,
           coalesce(quantity, 1) * coalesce(unit_price, 5000) * CASE WHEN isodow(sold_on) >= 6 THEN 0.8 ELSE 1 END
               - coalesce(discount, 0)
    FROM deals WHERE total_amount IS NOT NULL
    UNION ALL VALUES ('duration_rule', NULL, NULL), ('sales_rule', NULL, NULL)
), errors AS (
    SELECT predictor, count(label) AS samples, avg(abs(label - guess)) AS mae, avg((label - guess) ** 2) AS mse,
           nullif(var_pop(label), 0) AS spread
    FROM predictions GROUP BY predictor
)
SELECT predictor, unnest(['mae', 'rmse', 'r2']) AS metric, samples,
       unnest([mae, sqrt(mse), 1 - mse / spread]) AS metric_value
FROM errors
UNION ALL
SELECT 'severity_rule', 'accuracy', count(*), avg((k.severity = severity_label)::INT)
FROM {{keyword_severity}} k JOIN {{normalize_severity}} s ON s.id = bug_id
WHERE method <> 'default' AND severity_label IS NOT NULL
