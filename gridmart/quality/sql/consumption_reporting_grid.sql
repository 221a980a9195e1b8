WITH expected AS (
    SELECT *, unnest(['Residential_LV', 'Commercial_LV', 'Industrial_HV', 'Special_Load_HV'])
        AS class
    FROM (SELECT disco_name, unnest((SELECT list(report_month)
        FROM $calendar_months)) AS report_month
        FROM discos)
)
SELECT
    report_month,
    disco_name,
    class AS customer_class,
    count(DISTINCT report_id) AS report_count,
    count(DISTINCT feeder_id) AS feeder_count,
    count(report_id) = 0 AS is_gap
FROM expected
LEFT JOIN consumption
    ON disco = disco_name AND consumption.customer_class = class
    AND date_trunc('month', record_date) = report_month
GROUP BY ALL
