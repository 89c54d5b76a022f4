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
SELECT batch, Route, count(*) AS overnight_trips, CAST(max(CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 1440 ELSE arr_min - dep_min END) AS INTEGER) AS max_duration
FROM clocked WHERE dep_min IS NOT NULL AND arr_min IS NOT NULL AND (arr_min >= 1440 OR arr_min < dep_min)
GROUP BY 1, 2
