SELECT *, max(sent_at) OVER earlier AS newest_before,
       (epoch_us(newest_before) - epoch_us(sent_at)) / 1e6 AS late_seconds
FROM (SELECT DISTINCT topic, partition_no, offset_no, sent_at FROM topic_records)
WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY late_seconds > 600
