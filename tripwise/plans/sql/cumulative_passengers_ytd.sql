WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
days AS (
  SELECT Route, Date, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers_day
  FROM trips WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2
)
SELECT Route, Date, passengers_day,
  CAST(sum(passengers_day) OVER (PARTITION BY Route, year(Date) ORDER BY Date) AS BIGINT) AS passengers_ytd
FROM days
