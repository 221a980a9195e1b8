WITH returns AS (
    SELECT disco AS disco_name, report_month, restated, CASE
        WHEN energy_billed_mwh BETWEEN 0 AND 150000 AND first_billed_mwh BETWEEN 0 AND 150000
            THEN energy_billed_mwh - first_billed_mwh
        ELSE 0
    END AS change
    FROM $consumption_restatement_merge
)
SELECT
    disco_name,
    year(report_month)::INT AS year,
    count(*) AS return_count,
    count(*) FILTER (restated) AS restated_count,
    count(*) FILTER (change > 0) AS raised_count,
    count(*) FILTER (change < 0) AS lowered_count,
    sum(change) AS net_change_mwh
FROM returns SEMI JOIN discos USING (disco_name)
GROUP BY ALL
