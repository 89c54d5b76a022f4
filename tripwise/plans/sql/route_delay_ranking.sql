WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
r AS (
  SELECT batch, Route, avg(Delay) AS avg_delay, count(*) AS trips
  FROM trips WHERE Route IS NOT NULL GROUP BY batch, Route HAVING count(Delay) > 0
)
SELECT batch, CAST(row_number() OVER (PARTITION BY batch ORDER BY avg_delay DESC, Route ASC) AS INTEGER) AS rank,
  Route, avg_delay, trips
FROM r QUALIFY rank <= 5
