WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
),
first AS (SELECT batch, min(committed_at) AS first_committed_at FROM batch_commits GROUP BY batch)
SELECT f.file_path, f.batch, f.modified_at, c.first_committed_at
FROM files f JOIN first c USING (batch)
WHERE f.modified_at > c.first_committed_at
