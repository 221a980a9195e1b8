WITH months AS (
    SELECT site_id, report_month, EXISTS (
        FROM renewable
        WHERE renewable.site_id = expected.site_id
            AND date_trunc('month', record_date) = report_month
    ) AS is_covered
    FROM $site_months expected
)
SELECT site_id, min(report_month) AS gap_start, max(report_month) AS gap_end,
    count(*)::INT AS months_missing
FROM (
    SELECT *, sum(is_covered::INT)
        OVER (PARTITION BY site_id ORDER BY report_month) AS reports_so_far
    FROM months
)
WHERE NOT is_covered
GROUP BY site_id, reports_so_far
