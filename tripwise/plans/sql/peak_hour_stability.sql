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
hourly AS (
  SELECT batch, CAST((dep_min % 1440) // 60 AS INTEGER) AS DepartureHour, CASE WHEN count(Passengers) > 0 THEN CAST(sign(sum(Passengers)) * ((200 * abs(sum(Passengers)) + count(Passengers)) // (2 * count(Passengers))) AS DOUBLE) / 100 END AS AvgPassengers
  FROM clocked GROUP BY ALL
),
overall AS (
  SELECT batch, CAST(sum(Passengers) AS DOUBLE) / nullif(count(Passengers), 0) AS mean_p FROM trips GROUP BY batch
),
peaks AS (
  SELECT h.DepartureHour, h.AvgPassengers >= o.mean_p AS Peak_hour FROM hourly h JOIN overall o USING (batch)
)
SELECT DepartureHour, count(*) AS batches, count(*) FILTER (WHERE Peak_hour) AS peak_batches,
  CAST(count(*) FILTER (WHERE Peak_hour) AS DOUBLE) / count(*) AS peak_share
FROM peaks WHERE DepartureHour IS NOT NULL GROUP BY 1
