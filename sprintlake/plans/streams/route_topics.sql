SELECT topic, count(*) AS message_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM topic_records WHERE topic IN ('tasks', 'bugs') GROUP BY topic
