WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
),
pending AS (SELECT batch FROM files WHERE batch NOT IN (SELECT batch FROM batch_commits))
SELECT batch, CAST(row_number() OVER (ORDER BY batch) AS INTEGER) AS rank
FROM pending QUALIFY rank <= 2
