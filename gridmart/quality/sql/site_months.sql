-- Each generation site with every calendar month from that of its commissioning.
SELECT *
FROM (SELECT *, unnest((SELECT list(report_month) FROM $calendar_months)) AS report_month
    FROM renewable_sites)
WHERE commissioned_on IS NULL OR last_day(report_month) >= commissioned_on
