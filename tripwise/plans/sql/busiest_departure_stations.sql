WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
s AS (
  SELECT batch, DepartureStation AS station, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers, count(*) AS trips
  FROM trips WHERE DepartureStation IS NOT NULL GROUP BY 1, 2
)
SELECT batch, CAST(row_number() OVER (PARTITION BY batch ORDER BY passengers DESC, station ASC) AS INTEGER) AS rank,
  station, passengers, trips
FROM s QUALIFY rank <= 10
