WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
distinct_trips AS (
  SELECT Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay,
    min(batch) AS batch, arg_min(source_file, batch || chr(0) || source_file) AS source_file
  FROM trips GROUP BY ALL
),
tagged AS (SELECT *, CASE WHEN regexp_matches(source_file, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
      THEN make_date(TRY_CAST(substr(source_file, 20, 4) AS INTEGER), TRY_CAST(substr(source_file, 25, 2) AS INTEGER), 1) END AS fmonth FROM distinct_trips),
checked AS (SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$'), false)
        OR NOT coalesce(regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$'), false)
        OR TRY_CAST(split_part(DepartureTime, ':', 1) AS INTEGER) > 23 THEN 'bad_clock' END,
      CASE WHEN Date IS NOT NULL AND (fmonth IS NULL OR Date < fmonth - INTERVAL 1 MONTH OR Date > last_day(fmonth)) THEN 'bad_date' END,
      CASE WHEN Delay NOT BETWEEN -60 AND 1440 THEN 'bad_delay' END,
      CASE WHEN Passengers NOT BETWEEN 0 AND 2000 THEN 'bad_passengers' END,
      CASE WHEN TransportType NOT IN ('Bus', 'Tram', 'Metro', 'Train') THEN 'bad_type' END,
      CASE WHEN Date IS NULL OR TransportType IS NULL OR Route IS NULL OR Passengers IS NULL OR DepartureStation IS NULL
        OR ArrivalStation IS NULL OR Delay IS NULL THEN 'null_field' END
    ], lambda x: x IS NOT NULL) AS reasons FROM tagged),
kept AS (
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep_min,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(ArrivalTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INTEGER) END AS arr_min
  FROM checked WHERE len(reasons) = 0
)
SELECT Date, TransportType, Route, DepartureTime,
  lpad(CAST((arr_min % 1440) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(arr_min % 60 AS VARCHAR), 2, '0') AS ArrivalTime,
  Passengers, DepartureStation, ArrivalStation, Delay,
  CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, CAST(day(Date) AS INTEGER) AS Day,
  CAST(isodow(Date) AS INTEGER) AS DayOfWeek,
  CASE WHEN Delay <= 0 THEN 'On Time' WHEN Delay <= 10 THEN 'Short Delay' WHEN Delay <= 20 THEN 'Medium Delay' ELSE 'Long Delay' END AS DelayCategory,
  CAST(CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 1440 ELSE arr_min - dep_min END AS INTEGER) AS Duration,
  batch
FROM kept
