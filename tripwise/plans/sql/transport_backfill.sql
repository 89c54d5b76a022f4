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
)
SELECT Date, TransportType, Route, DepartureTime,
  CASE WHEN arr_min IS NULL THEN ArrivalTime
    ELSE lpad(CAST((arr_min % 1440) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(arr_min % 60 AS VARCHAR), 2, '0') END AS ArrivalTime,
  Passengers, DepartureStation, ArrivalStation, Delay,
  CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, CAST(day(Date) AS INTEGER) AS Day,
  CAST(isodow(Date) AS INTEGER) AS DayOfWeek,
  CASE WHEN Delay IS NULL THEN NULL WHEN Delay <= 0 THEN 'On Time' WHEN Delay <= 10 THEN 'Short Delay'
    WHEN Delay <= 20 THEN 'Medium Delay' ELSE 'Long Delay' END AS DelayCategory,
  CAST(CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 1440 ELSE arr_min - dep_min END AS INTEGER) AS Duration,
  batch
FROM clocked
