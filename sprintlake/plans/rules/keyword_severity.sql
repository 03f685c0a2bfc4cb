WITH levels (level, place, words) AS (VALUES
    ('fatal', 1, '崩溃 死机 数据丢失 安全漏洞 资金 越权 注入 fatal'),
    ('serious', 2, '超时 白屏 报错 500 无法 异常 错误 失败 serious'),
    ('normal', 3, '显示 样式 偏移 乱码 格式 排列 排序 normal'),
    ('minor', 4, '拼写 颜色 间距 提示 文案 建议 minor')
), hits AS (
    SELECT id, title, level, place,
           len([word FOR word IN string_split(words, ' ') IF contains(lower(title), word)]) AS found
    FROM (SELECT id, title, unnest((SELECT list(levels) FROM levels), recursive := true) FROM bugs)
), tallied AS (
    SELECT id, title, list(found::INT ORDER BY place) AS per_level, max(found) AS most, sum(found) AS total,
           first(level ORDER BY found DESC, place) AS winner, total > 0 AND 10 * most >= 3 * total AS is_clear
    FROM hits GROUP BY id, title
)
SELECT id AS bug_id, CASE WHEN is_clear THEN winner ELSE 'normal' END AS severity,
       CASE WHEN title = '' THEN 0 WHEN is_clear THEN (2000 * most + total) // (2 * total) / 1000 ELSE 0.5 END
           AS confidence,
       CASE WHEN title = '' THEN 'default' ELSE 'keyword_rules' END AS method,
       per_level[1] AS fatal_hits, per_level[2] AS serious_hits, per_level[3] AS normal_hits, per_level[4] AS minor_hits
FROM tallied
