WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
cells AS (
  SELECT batch, unnest([
    {'field': 'TransportType', 'value': TransportType}, {'field': 'Route', 'value': Route},
    {'field': 'DepartureTime', 'value': split_part(DepartureTime, ':', 1)}, {'field': 'ArrivalTime', 'value': split_part(ArrivalTime, ':', 1)},
    {'field': 'Passengers', 'value': CAST(Passengers AS VARCHAR)}, {'field': 'DepartureStation', 'value': DepartureStation},
    {'field': 'ArrivalStation', 'value': ArrivalStation}, {'field': 'Delay', 'value': CAST(Delay AS VARCHAR)}], recursive := true)
  FROM trips
),
sizes AS (SELECT batch, count(*) AS trips, lag(batch) OVER (ORDER BY batch) AS previous FROM trips GROUP BY batch),
shares AS (
  SELECT batch, field, value, count(*) / any_value(s.trips) AS share, count(*) AS n
  FROM cells JOIN sizes s USING (batch) GROUP BY ALL
),
pairs AS (
  -- every value of a batch or of the one before it
  SELECT s.batch, v.field, v.value, sum(v.share) FILTER (v.batch = s.batch) AS here, sum(v.share) FILTER (v.batch = s.previous) AS before
  FROM sizes s JOIN shares v ON v.batch = s.batch OR v.batch = s.previous GROUP BY ALL
)
SELECT p.batch, p.field,
  coalesce(sum(here) FILTER (value IS NULL), 0) AS null_share,
  count(*) FILTER (value IS NOT NULL AND here IS NOT NULL) AS distinct_values,
  CASE WHEN any_value(s.previous) IS NOT NULL THEN sum(abs(coalesce(here, 0) - coalesce(before, 0))) / 2 END AS drift
FROM pairs p JOIN sizes s USING (batch) GROUP BY p.batch, p.field
