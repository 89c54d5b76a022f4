WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
r AS (
  SELECT batch, Route, count(*) AS trips, CAST(coalesce(sum(greatest(Delay, 0)), 0) AS BIGINT) AS delay_minutes
  FROM trips WHERE Route IS NOT NULL GROUP BY 1, 2
)
SELECT batch, Route, trips, delay_minutes,
  CAST(delay_minutes AS DOUBLE) / nullif(sum(delay_minutes) OVER (PARTITION BY batch), 0) AS delay_share
FROM r
