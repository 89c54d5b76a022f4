WITH per_file AS (
  SELECT source_file, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch, count(*) AS rows
  FROM trip_records GROUP BY source_file
)
SELECT source_file, batch, rows,
  (SELECT count(*) FROM per_file q WHERE q.batch = p.batch AND q.source_file <> p.source_file) > 0 AS collides
FROM per_file p
