WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
r AS (
  SELECT Route, Delay, row_number() OVER (PARTITION BY Route ORDER BY Delay) AS pos, count(*) OVER (PARTITION BY Route) AS n
  FROM trips WHERE Route IS NOT NULL AND Delay IS NOT NULL
)
SELECT Route, max(n) AS n,
  CAST(min(Delay) FILTER (WHERE pos * 100 >= n * 50) AS INTEGER) AS p50,
  CAST(min(Delay) FILTER (WHERE pos * 100 >= n * 90) AS INTEGER) AS p90,
  CAST(min(Delay) FILTER (WHERE pos * 100 >= n * 95) AS INTEGER) AS p95
FROM r GROUP BY Route
