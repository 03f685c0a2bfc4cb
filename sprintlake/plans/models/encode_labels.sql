SELECT id AS bug_id, (dense_rank() OVER (ORDER BY severity) - 1)::INT AS label_index, severity AS decoded_label
FROM bugs WHERE severity IS NOT NULL
