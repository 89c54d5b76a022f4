WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
)
SELECT Route, strftime(Date, '%Y_%m') AS month, count(*) AS trips, count(*) FILTER (WHERE Delay <= 0) AS on_time,
  CAST(count(*) FILTER (WHERE Delay <= 0) AS DOUBLE) / count(*) AS on_time_rate
FROM trips WHERE Route IS NOT NULL AND Date IS NOT NULL AND Delay IS NOT NULL GROUP BY 1, 2
