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
SELECT CAST(isodow(Date) AS INTEGER) AS DayOfWeek, CAST((dep_min % 1440) // 60 AS INTEGER) AS DepartureHour,
  count(*) AS trips, avg(Passengers) AS avg_passengers, avg(Delay) AS avg_delay
FROM clocked WHERE Date IS NOT NULL AND dep_min IS NOT NULL GROUP BY 1, 2
