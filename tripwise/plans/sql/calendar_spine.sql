WITH monthly AS (
  SELECT file_path, landed_at,
    make_date(CAST(substr(file_name, 20, 4) AS INTEGER), CAST(substr(file_name, 25, 2) AS INTEGER), 1) AS file_month
  FROM raw_files
  WHERE ends_with(file_name, '.csv') AND regexp_matches(file_name, '^rawTransportDataOf_[0-9]{4}_(0[1-9]|1[0-2])')
),
days AS (
  SELECT CAST(d AS DATE) AS Date
  FROM (SELECT min(file_month) AS lo, max(file_month) AS hi FROM monthly) b,
    generate_series(CAST(b.lo AS TIMESTAMP), CAST(last_day(b.hi) AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT Date, strftime(Date, '%Y_%m') AS month_key, CAST(isodow(Date) AS INTEGER) AS DayOfWeek,
  Date IN (SELECT Date FROM weather_days) AS weather_day
FROM days
