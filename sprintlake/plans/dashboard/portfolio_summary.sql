SELECT total_projects, total_tasks, completed_tasks AS done_tasks,
       CASE WHEN total_tasks = 0 THEN '0%'
            ELSE printf('%.1f%%', (2000 * completed_tasks + total_tasks) // (2 * total_tasks) / 10)
       END AS completion_text,
       total_bugs, active_bugs
FROM {{dashboard_totals}}
