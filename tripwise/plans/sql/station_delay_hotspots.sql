WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
s AS (
  SELECT ArrivalStation AS station, count(*) AS n, avg(Delay) AS avg_delay
  FROM trips WHERE ArrivalStation IS NOT NULL AND Delay IS NOT NULL GROUP BY 1 HAVING count(*) >= 100
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, station ASC) AS INTEGER) AS rank, station, n, avg_delay
FROM s QUALIFY rank <= 20
