WITH buckets AS (
    SELECT range::INT AS bucket, TIMESTAMP '2025-06-23 12:00:00' + to_days(bucket) AS bucket_start,
           bucket_start + INTERVAL 24 HOUR AS bucket_end
    FROM range(7)
)
SELECT bucket, bucket_start, strftime(bucket_start, '%m-%d') AS label,
       (SELECT count(*) FROM tasks WHERE finished_date >= bucket_start AND finished_date < bucket_end) AS tasks_done,
       (SELECT count(*) FROM bugs WHERE resolved_at >= bucket_start AND resolved_at < bucket_end) AS bugs_resolved
FROM buckets
