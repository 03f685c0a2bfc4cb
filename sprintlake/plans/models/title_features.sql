SELECT id AS bug_id,
       len([w FOR w IN string_split('崩溃 死机 数据丢失 安全漏洞 资金 越权 注入', ' ') IF contains(title, w)])::INT AS fatal_hits,
       len([w FOR w IN string_split('超时 白屏 报错 500 无法 异常 错误 失败', ' ') IF contains(title, w)])::INT AS serious_hits,
       len([w FOR w IN string_split('显示 样式 偏移 乱码 格式 排列 排序', ' ') IF contains(title, w)])::INT AS normal_hits,
       len([w FOR w IN string_split('拼写 颜色 间距 提示 文案 建议', ' ') IF contains(title, w)])::INT AS minor_hits,
       length(title)::INT AS title_length,
       regexp_matches(title, '[\x00-\x40\x5B-\x60\x7B-\x7F]')::INT AS has_ascii_nonletter,
       concat_ws(' ', fatal_hits, serious_hits, normal_hits, minor_hits, title_length, has_ascii_nonletter)
           AS feature_text
FROM bugs
