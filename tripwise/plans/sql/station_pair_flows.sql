WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
)
SELECT batch, DepartureStation, ArrivalStation, count(*) AS trips, CAST(sum(Passengers) AS BIGINT) AS passengers
FROM trips WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
GROUP BY 1, 2, 3
