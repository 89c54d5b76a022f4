WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
)
SELECT batch, count(*) AS commits, min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at,
  count(DISTINCT run_id) AS runs, batch IN (SELECT batch FROM files) AS has_file
FROM batch_commits GROUP BY batch
