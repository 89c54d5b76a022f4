WITH monthly AS (
  SELECT file_path, landed_at,
    make_date(CAST(substr(file_name, 20, 4) AS INTEGER), CAST(substr(file_name, 25, 2) AS INTEGER), 1) AS file_month
  FROM raw_files
  WHERE ends_with(file_name, '.csv') AND regexp_matches(file_name, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
)
SELECT file_path, file_month,
  CAST(floor((epoch(landed_at) - epoch(CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late,
  EXISTS (SELECT 1 FROM monthly g WHERE g.file_month > m.file_month AND g.landed_at < m.landed_at) AS overtaken
FROM monthly m
