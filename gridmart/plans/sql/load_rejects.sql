SELECT dataset, report_id, reason, count(*) AS rejected_rows
FROM $judged_reports
WHERE reason IS NOT NULL
GROUP BY ALL
