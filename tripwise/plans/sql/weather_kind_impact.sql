WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
kinds AS (SELECT DISTINCT Date, kind FROM weather_days),
tagged AS (
  SELECT t.Date, t.Delay, k.kind FROM trips t JOIN kinds k USING (Date)
  UNION ALL
  SELECT t.Date, t.Delay, 'none' AS kind FROM trips t WHERE t.Date IS NOT NULL AND t.Date NOT IN (SELECT Date FROM kinds)
)
SELECT kind, count(DISTINCT Date) AS days, count(*) AS trips, avg(Delay) AS avg_delay,
  CAST(count(*) FILTER (WHERE Delay > 20) AS DOUBLE) / nullif(count(Delay), 0) AS long_delay_share
FROM tagged GROUP BY kind
