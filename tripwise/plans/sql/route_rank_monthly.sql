WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
m AS (
  SELECT strftime(Date, '%Y_%m') AS month, Route, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers
  FROM trips WHERE Route IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2
)
SELECT month, Route, passengers, CAST(dense_rank() OVER (PARTITION BY month ORDER BY passengers DESC) AS INTEGER) AS rank
FROM m
