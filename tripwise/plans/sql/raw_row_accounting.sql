WITH copies AS (
  SELECT *, row_number() OVER (
    PARTITION BY Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay
    ORDER BY regexp_extract(source_file, '^(?:raw)?([^.]*)', 1), source_file) AS copy,
    CASE WHEN regexp_matches(source_file, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
      THEN make_date(TRY_CAST(substr(source_file, 20, 4) AS INTEGER), TRY_CAST(substr(source_file, 25, 2) AS INTEGER), 1) END AS fmonth
  FROM trip_records
  WHERE ends_with(source_file, '.csv')
),
outcomes AS (
  SELECT source_file, CASE
    WHEN copy > 1 THEN 'repeated'
    WHEN coalesce(regexp_matches(DepartureTime, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$') AND regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$')
      AND Date BETWEEN fmonth - INTERVAL 1 MONTH AND last_day(fmonth) AND Delay BETWEEN -60 AND 1440 AND Passengers BETWEEN 0 AND 2000
      AND TransportType IN ('Bus', 'Tram', 'Metro', 'Train') AND Route IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL, false)
      THEN 'published' ELSE 'quarantined' END AS outcome
  FROM copies
  UNION ALL
  SELECT source_file, 'skipped' FROM trip_records WHERE NOT ends_with(source_file, '.csv')
)
SELECT source_file, count(*) AS rows, count(*) FILTER (outcome = 'published') AS published, count(*) FILTER (outcome = 'quarantined') AS quarantined,
  count(*) FILTER (outcome = 'repeated') AS repeated, count(*) FILTER (outcome = 'skipped') AS skipped
FROM outcomes GROUP BY source_file
