WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
rewritten AS (
  SELECT *, regexp_replace(ArrivalTime, '^2[45]:', '00:') AS arr_text FROM trips
),
hourly AS (
  SELECT batch,
    CASE WHEN regexp_matches(arr_text, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
      THEN CAST(split_part(arr_text, ':', 1) AS INTEGER) END AS DepartureHour,
    CASE WHEN count(Passengers) > 0 THEN CAST(sign(sum(Passengers)) * ((200 * abs(sum(Passengers)) + count(Passengers)) // (2 * count(Passengers))) AS DOUBLE) / 100 END AS AvgPassengers
  FROM rewritten GROUP BY ALL
),
overall AS (
  SELECT batch, CAST(sum(Passengers) AS DOUBLE) / nullif(count(Passengers), 0) AS mean_p FROM trips GROUP BY batch
)
SELECT h.batch, h.DepartureHour, h.AvgPassengers, h.AvgPassengers >= o.mean_p AS Peak_hour
FROM hourly h JOIN overall o USING (batch)
