WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
rewritten AS (
  SELECT *, regexp_replace(ArrivalTime, '^2[45]:', '00:') AS arr_text FROM trips
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep_min,
    CASE WHEN regexp_matches(arr_text, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
      THEN CAST(split_part(arr_text, ':', 1) AS INTEGER) * 60 + CAST(split_part(arr_text, ':', 2) AS INTEGER) END AS arr_min
  FROM rewritten
)
SELECT Date, TransportType, Route, DepartureTime, arr_text AS ArrivalTime,
  Passengers, DepartureStation, ArrivalStation, Delay,
  CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, CAST(day(Date) AS INTEGER) AS Day,
  CASE WHEN Delay <= 0 THEN 'On Time' WHEN Delay <= 10 THEN 'Short Delay'
    WHEN Delay <= 20 THEN 'Medium Delay' ELSE 'Long Delay' END AS DelayCategory,
  CAST(CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 720 ELSE arr_min - dep_min END AS INTEGER) AS Duration,
  batch
FROM clocked
