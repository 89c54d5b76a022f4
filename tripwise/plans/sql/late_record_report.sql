WITH tagged AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
      THEN make_date(TRY_CAST(substr(source_file, 20, 4) AS INTEGER), TRY_CAST(substr(source_file, 25, 2) AS INTEGER), 1) END AS fmonth FROM trip_records
)
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE Date BETWEEN fmonth AND last_day(fmonth)) AS in_month,
  count(*) FILTER (WHERE Date < fmonth) AS earlier,
  count(*) FILTER (WHERE Date > last_day(fmonth)) AS later,
  count(*) FILTER (WHERE Date IS NULL) AS no_date
FROM tagged WHERE fmonth IS NOT NULL GROUP BY source_file
