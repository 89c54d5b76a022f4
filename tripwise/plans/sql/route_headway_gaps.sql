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
  SELECT Route, Date, DepartureStation, dep_min % 1440 AS m,
    dep_min % 1440 - lag(dep_min % 1440) OVER (PARTITION BY Route, Date, DepartureStation ORDER BY dep_min % 1440) AS gap
  FROM clocked WHERE Route IS NOT NULL AND Date IS NOT NULL AND DepartureStation IS NOT NULL AND dep_min IS NOT NULL
)
SELECT Route, Date, DepartureStation, count(*) AS departures, CAST(max(gap) AS INTEGER) AS max_gap
FROM d GROUP BY 1, 2, 3
