-- Share of calendar days per month with at least one report.
SELECT id, year, month,
       CAST(count(DISTINCT day) AS INTEGER) AS days_with_data,
       CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month,
       count(DISTINCT day) / day(last_day(make_date(year, month, 1))) AS coverage
FROM readings
WHERE id IS NOT NULL AND try(make_date(year, month, day)) IS NOT NULL
GROUP BY id, year, month
