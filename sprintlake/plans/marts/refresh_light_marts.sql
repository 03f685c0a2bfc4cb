SELECT * FROM {{project_health_simple}}
