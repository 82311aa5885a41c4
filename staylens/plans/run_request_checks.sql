-- Status, address and row limit of every submitted run.
WITH checked AS (
  SELECT run_id, input_path, file_system, report, row_limit,
         CASE WHEN input_path IS NULL OR input_path = '' THEN 'no_path'
              WHEN file_system IS NULL OR file_system NOT IN ('local', 'hdfs') THEN 'bad_file_system'
              WHEN report IS NULL OR report NOT IN ('couples', 'domestic', 'family', 'all') THEN 'bad_report'
              WHEN row_limit < 0 THEN 'bad_limit'
              ELSE 'ok' END AS status
  FROM run_requests
)
SELECT run_id, status,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN file_system = 'local' THEN input_path
            WHEN regexp_matches(input_path, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN input_path
            ELSE 'hdfs://' || input_path END AS uri,
       CASE WHEN status <> 'ok' THEN NULL
            ELSE COALESCE(row_limit, CASE report WHEN 'couples' THEN 3 WHEN 'domestic' THEN 1
                                                 WHEN 'family' THEN 3 END) END AS effective_limit
FROM checked
