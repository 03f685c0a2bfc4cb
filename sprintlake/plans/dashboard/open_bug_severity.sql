SELECT severity,
       CASE severity WHEN 'fatal' THEN '致命' WHEN 'serious' THEN '严重' WHEN 'normal' THEN '一般'
            WHEN 'minor' THEN '轻微' WHEN 'suggestion' THEN '建议' ELSE severity END AS display_label,
       count(*) AS bug_count
FROM bugs WHERE status <> 'closed' GROUP BY severity
