WITH taken (entity, claim) AS (
    SELECT 'user', account FROM users UNION ALL SELECT 'product', code FROM products
    UNION ALL SELECT 'project', code FROM projects UNION ALL SELECT 'department', name FROM departments
), claims AS (
    SELECT seq, entity, outcome,
           CASE WHEN outcome <> 'invalid'
                THEN body ->> CASE entity WHEN 'user' THEN 'account' WHEN 'department' THEN 'name' ELSE 'code' END
           END AS claim
    FROM (SELECT DISTINCT seq, body FROM change_requests) JOIN {{apply_change_log}} USING (seq)
    WHERE op = 'create' AND entity IN ('user', 'product', 'project', 'department')
)
SELECT seq, entity, claim AS unique_value,
       CASE WHEN outcome = 'invalid' THEN 'invalid' WHEN outcome = 'applied' THEN 'accepted'
            WHEN EXISTS (FROM taken WHERE entity = c.entity AND claim = c.claim) THEN 'exists'
            ELSE 'repeated' END AS outcome
FROM claims c
