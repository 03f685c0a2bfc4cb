SELECT * FROM {{dashboard_totals}}
