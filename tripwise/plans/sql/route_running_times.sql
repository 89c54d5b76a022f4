WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep_min,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(ArrivalTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INTEGER) END AS arr_min
  FROM trips
),
d AS (
  SELECT Route, CAST((dep_min % 1440) // 60 AS INTEGER) AS DepartureHour, CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 1440 ELSE arr_min - dep_min END AS Duration
  FROM clocked WHERE Route IS NOT NULL AND dep_min IS NOT NULL AND arr_min IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Route, DepartureHour ORDER BY Duration) AS pos,
    count(*) OVER (PARTITION BY Route, DepartureHour) AS cnt
  FROM d
)
SELECT Route, DepartureHour, count(*) AS n, avg(Duration) AS avg_duration,
  CAST(min(Duration) FILTER (WHERE pos * 100 >= cnt * 50) AS INTEGER) AS p50,
  CAST(min(Duration) FILTER (WHERE pos * 100 >= cnt * 90) AS INTEGER) AS p90
FROM r GROUP BY 1, 2
