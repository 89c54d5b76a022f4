WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
)
SELECT batch, file_path, landed_at FROM files
WHERE batch NOT IN (SELECT batch FROM batch_commits)
