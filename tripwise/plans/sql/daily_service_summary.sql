WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
)
SELECT Date, count(*) AS trips, CAST(sum(Passengers) AS BIGINT) AS passengers, avg(Delay) AS avg_delay,
  Date IN (SELECT Date FROM weather_days) AS weather_day
FROM trips WHERE Date IS NOT NULL GROUP BY Date
