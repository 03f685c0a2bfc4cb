SELECT coalesce(severity_label, 'minor') AS severity_label, count(*) AS bug_count FROM {{normalize_severity}} GROUP BY 1
