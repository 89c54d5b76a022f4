WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
)
SELECT Route, CASE WHEN count(Passengers) > 0 THEN CAST(sign(sum(Passengers)) * ((200 * abs(sum(Passengers)) + count(Passengers)) // (2 * count(Passengers))) AS DOUBLE) / 100 END AS AvgPassengers, CASE WHEN count(Delay) > 0 THEN CAST(sign(sum(Delay)) * ((200 * abs(sum(Delay)) + count(Delay)) // (2 * count(Delay))) AS DOUBLE) / 100 END AS AvgDelay, count(*) AS Trips
FROM trips GROUP BY Route
