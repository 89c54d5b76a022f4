WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
)
SELECT Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay,
  'TransportDataOf_' || strftime(Date, '%Y_%m') AS batch
FROM trips WHERE Date IS NOT NULL
