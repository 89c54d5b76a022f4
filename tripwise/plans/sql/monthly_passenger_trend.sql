WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
m AS (
  SELECT date_trunc('month', Date) AS mon, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers
  FROM trips WHERE Date IS NOT NULL GROUP BY 1
)
SELECT strftime(a.mon, '%Y_%m') AS month, a.trips, a.passengers,
  a.passengers - b.passengers AS change,
  CASE WHEN b.passengers <> 0 THEN CAST(a.passengers - b.passengers AS DOUBLE) / b.passengers END AS pct_change
FROM m a LEFT JOIN m b ON b.mon = a.mon - INTERVAL 1 MONTH
