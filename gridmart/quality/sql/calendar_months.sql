-- The first day of each month of the calendar.
SELECT month::DATE AS report_month
FROM generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) months (month)
