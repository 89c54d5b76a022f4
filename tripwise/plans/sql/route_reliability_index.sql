WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep_min,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(ArrivalTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INTEGER) END AS arr_min
  FROM trips
),
timed AS (
  SELECT Route, Date, CAST((dep_min % 1440) // 60 AS INTEGER) AS hour,
    CASE WHEN arr_min - dep_min < 0 THEN arr_min - dep_min + 1440 ELSE arr_min - dep_min END - Delay AS running
  FROM clocked
  WHERE Route IS NOT NULL AND Date IS NOT NULL AND dep_min IS NOT NULL AND arr_min IS NOT NULL AND Delay IS NOT NULL
),
ranked AS (
  SELECT Route, hour, running, row_number() OVER (PARTITION BY Route, hour ORDER BY running) AS pos,
    count(*) OVER (PARTITION BY Route, hour) AS n
  FROM timed
),
medians AS (
  SELECT Route, hour, min(running) FILTER (WHERE pos * 100 >= n * 50) AS median FROM ranked GROUP BY 1, 2
)
SELECT t.Route, strftime(t.Date, '%Y_%m') AS month, count(*) AS trips,
  count(*) FILTER (WHERE abs(t.running - m.median) <= 5) AS reliable,
  CAST(count(*) FILTER (WHERE abs(t.running - m.median) <= 5) AS DOUBLE) / count(*) AS reliable_share
FROM timed t JOIN medians m USING (Route, hour)
GROUP BY 1, 2
