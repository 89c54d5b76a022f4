WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
days AS (SELECT DISTINCT Route, Date FROM trips WHERE Route IS NOT NULL AND Date IS NOT NULL)
SELECT d.Route, d.Date, count(*) AS trips_7d, avg(t.Delay) AS avg_delay_7d
FROM days d JOIN trips t ON t.Route = d.Route AND t.Date BETWEEN d.Date - 6 AND d.Date
GROUP BY 1, 2
