WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
w AS (SELECT *, Date IN (SELECT Date FROM weather_days) AS weather_day FROM trips WHERE Route IS NOT NULL AND Date IS NOT NULL)
SELECT Route, weather_day, count(*) AS trips, avg(Delay) AS avg_delay,
  CAST(count(*) FILTER (WHERE Delay > 20) AS DOUBLE) / nullif(count(Delay), 0) AS long_delay_share
FROM w GROUP BY 1, 2
