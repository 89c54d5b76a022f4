WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
clocked AS (
  SELECT batch,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep_min,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(ArrivalTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INTEGER) END AS arr_min
  FROM trips
)
SELECT batch, count(*) AS trips,
  count(*) FILTER (WHERE dep_min IS NULL) AS bad_departure,
  count(*) FILTER (WHERE arr_min IS NULL) AS bad_arrival,
  count(*) FILTER (WHERE arr_min >= 1440) AS unwrapped_overnight,
  count(*) FILTER (WHERE arr_min < 1440 AND arr_min < dep_min) AS wrapped_overnight
FROM clocked GROUP BY batch
