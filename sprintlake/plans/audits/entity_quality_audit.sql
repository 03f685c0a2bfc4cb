WITH checked (column_name, cells) AS (
    SELECT 'users.role', list(role IN ('admin', 'pm', 'dev', 'qa', 'po')) FROM users
    UNION ALL SELECT 'projects.status', list(status IN ('waiting', 'doing', 'suspended', 'closed', 'done'))
              FROM projects
    UNION ALL SELECT 'stories.status', list(status IN ('draft', 'active', 'developing', 'testing', 'done', 'closed'))
              FROM stories
    UNION ALL SELECT 'tasks.status', list(status IN ('todo', 'doing', 'done', 'closed', 'paused')) FROM tasks
    UNION ALL SELECT 'tasks.priority', list(priority IN ('urgent', 'high', 'medium', 'low')) FROM tasks
    UNION ALL SELECT 'bugs.severity', list(severity IN ('fatal', 'serious', 'normal', 'minor', 'suggestion')) FROM bugs
    UNION ALL SELECT 'bugs.status', list(status IN ('active', 'resolved', 'closed')) FROM bugs
    UNION ALL SELECT 'tasks.project_id', list(if(project_id IS NULL, NULL, project_id IN (SELECT id FROM projects)))
              FROM tasks
    UNION ALL SELECT 'bugs.project_id', list(if(project_id IS NULL, NULL, project_id IN (SELECT id FROM projects)))
              FROM bugs
    UNION ALL SELECT 'tasks.assigned_to', list(if(assigned_to IS NULL, NULL, assigned_to IN (SELECT id FROM users)))
              FROM tasks
    UNION ALL SELECT 'bugs.assigned_to', list(if(assigned_to IS NULL, NULL, assigned_to IN (SELECT id FROM users)))
              FROM bugs
    UNION ALL SELECT 'stories.product_id', list(if(product_id IS NULL, NULL, product_id IN (SELECT id FROM products)))
              FROM stories
    UNION ALL SELECT 'bugs.product_id', list(if(product_id IS NULL, NULL, product_id IN (SELECT id FROM products)))
              FROM bugs
    UNION ALL SELECT 'tasks.story_id', list(if(story_id IS NULL, NULL, story_id IN (SELECT id FROM stories)))
              FROM tasks
)
SELECT column_name, coalesce(len(cells), 0) AS row_count, row_count - coalesce(list_count(cells), 0) AS null_count,
       coalesce(len([allowed FOR allowed IN cells IF NOT allowed]), 0) AS bad_count
FROM checked
