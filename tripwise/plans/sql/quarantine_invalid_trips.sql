WITH tagged AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
      THEN make_date(TRY_CAST(substr(source_file, 20, 4) AS INTEGER), TRY_CAST(substr(source_file, 25, 2) AS INTEGER), 1) END AS fmonth FROM trip_records
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_matches(DepartureTime, '^[0-9]{1,2}:[0-5][0-9]$'), false)
        OR NOT coalesce(regexp_matches(ArrivalTime, '^[0-9]{1,2}:[0-5][0-9]$'), false)
        OR TRY_CAST(split_part(DepartureTime, ':', 1) AS INTEGER) > 23 THEN 'bad_clock' END,
      CASE WHEN Date IS NOT NULL AND (fmonth IS NULL OR Date < fmonth - INTERVAL 1 MONTH OR Date > last_day(fmonth)) THEN 'bad_date' END,
      CASE WHEN Delay NOT BETWEEN -60 AND 1440 THEN 'bad_delay' END,
      CASE WHEN Passengers NOT BETWEEN 0 AND 2000 THEN 'bad_passengers' END,
      CASE WHEN TransportType NOT IN ('Bus', 'Tram', 'Metro', 'Train') THEN 'bad_type' END,
      CASE WHEN Date IS NULL OR TransportType IS NULL OR Route IS NULL OR Passengers IS NULL OR DepartureStation IS NULL
        OR ArrivalStation IS NULL OR Delay IS NULL THEN 'null_field' END
    ], lambda x: x IS NOT NULL) AS reasons FROM tagged
)
SELECT Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay,
  source_file, len(reasons) = 0 AS valid, reasons
FROM checked
