WITH per_file AS (
  SELECT Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay,
    source_file, count(*) AS c
  FROM trip_records GROUP BY ALL
),
spread AS (
  SELECT *, count(*) OVER (PARTITION BY Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
    DepartureStation, ArrivalStation, Delay) AS files
  FROM per_file
)
SELECT source_file, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(c) FILTER (WHERE files > 1), 0) AS BIGINT) AS shared_rows
FROM spread GROUP BY source_file
