-- The address each submitted path resolves to, or its rejection.
SELECT run_id,
       CASE WHEN file_system = 'local' THEN input_path
            WHEN file_system = 'hdfs' AND regexp_matches(input_path, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN input_path
            WHEN file_system = 'hdfs' THEN 'hdfs://' || input_path END AS uri,
       COALESCE(file_system NOT IN ('local', 'hdfs'), TRUE) AS rejected
FROM run_requests
WHERE input_path IS NOT NULL
