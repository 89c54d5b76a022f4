WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
)
SELECT file_path, batch, CAST(row_number() OVER (ORDER BY file_path) AS INTEGER) AS rank
FROM files QUALIFY rank <= 1
