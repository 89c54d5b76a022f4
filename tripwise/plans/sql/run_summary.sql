WITH files AS (
  SELECT *, regexp_extract(file_name, '^(?:raw)?([^.]*)', 1) AS batch
  FROM raw_files
  WHERE ends_with(file_name, '.csv')
),
taken AS (
  SELECT batch, split_part(file_name, '.', 1) AS stem FROM files
  WHERE batch NOT IN (SELECT batch FROM batch_commits)
  ORDER BY batch LIMIT 2
)
SELECT CAST(count(*) AS INTEGER) AS processed,
  CASE WHEN count(*) = 0 THEN 'All raw data are transformed, You are up to date !'
    ELSE 'Transformation done for : ' || string_agg(' - ' || stem, '' ORDER BY batch) END AS message
FROM taken
