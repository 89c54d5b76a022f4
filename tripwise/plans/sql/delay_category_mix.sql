WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
cat AS (
  SELECT batch, CASE WHEN Delay IS NULL THEN NULL WHEN Delay <= 0 THEN 'On Time' WHEN Delay <= 10 THEN 'Short Delay'
    WHEN Delay <= 20 THEN 'Medium Delay' ELSE 'Long Delay' END AS DelayCategory
  FROM trips
)
SELECT batch, DelayCategory, count(*) AS trips,
  count(*) / CAST(sum(count(*)) OVER (PARTITION BY batch) AS DOUBLE) AS share
FROM cat GROUP BY batch, DelayCategory
