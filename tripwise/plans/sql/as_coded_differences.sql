WITH trips AS (
  SELECT *, regexp_extract(source_file, '^(?:raw)?([^.]*)', 1) AS batch, regexp_replace(ArrivalTime, '^2[45]:', '00:') AS legacy_arrival
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
clocked AS (
  -- minutes of the clocks as the corrected and as the legacy tables read them
  SELECT *,
    CASE WHEN regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS dep,
    CASE WHEN regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      THEN CAST(split_part(ArrivalTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(ArrivalTime, ':', 2) AS INTEGER) END AS arr,
    CASE WHEN regexp_matches(legacy_arrival, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
      THEN CAST(split_part(legacy_arrival, ':', 1) AS INTEGER) * 60 + CAST(split_part(legacy_arrival, ':', 2) AS INTEGER) END AS legacy_arr
  FROM trips
),
changed AS (
  SELECT batch, count(*) AS trips,
    count(*) FILTER (legacy_arrival IS DISTINCT FROM CASE WHEN arr IS NULL THEN ArrivalTime
      ELSE lpad(CAST((arr % 1440) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(arr % 60 AS VARCHAR), 2, '0') END) AS arrival_changed,
    count(*) FILTER (Delay IS NULL) AS category_changed,
    count(*) FILTER (CASE WHEN arr < dep THEN arr - dep + 1440 ELSE arr - dep END IS DISTINCT FROM
      CASE WHEN dep < 1440 THEN CASE WHEN legacy_arr < dep THEN legacy_arr - dep + 720 ELSE legacy_arr - dep END END) AS duration_changed
  FROM clocked GROUP BY batch
),
hourly AS (
  SELECT batch, unnest([{'side': 'corrected', 'hour': (dep % 1440) // 60}, {'side': 'legacy', 'hour': legacy_arr // 60}], recursive := true), Passengers FROM clocked
),
means AS (
  SELECT batch, side, hour,
    CASE WHEN count(Passengers) > 0 THEN CAST(sign(sum(Passengers)) * ((200 * abs(sum(Passengers)) + count(Passengers)) // (2 * count(Passengers))) AS DOUBLE) / 100 END AS mean
  FROM hourly WHERE hour IS NOT NULL GROUP BY ALL
),
peaks AS (
  SELECT batch, hour, bool_or(side = 'corrected') AS now, bool_or(side = 'legacy') AS earlier
  FROM means JOIN (SELECT batch, CAST(sum(Passengers) AS DOUBLE) / nullif(count(Passengers), 0) AS overall FROM trips GROUP BY batch) USING (batch)
  WHERE mean >= overall GROUP BY ALL
)
SELECT c.batch, c.trips, arrival_changed, category_changed, duration_changed,
  count(*) FILTER (now AND NOT earlier) AS peaks_gained, count(*) FILTER (earlier AND NOT now) AS peaks_lost
FROM changed c LEFT JOIN peaks p USING (batch) GROUP BY ALL
