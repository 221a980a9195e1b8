WITH mentions (disco_name, state, source, report_id) AS (
    SELECT disco_name, trim(piece, ' '), 'licence', NULL::BIGINT
    FROM (SELECT disco_name, unnest(string_split(states_covered, ',')) AS piece FROM discos)
    WHERE trim(piece, ' ') <> ''
    UNION SELECT disco, state, 'consumption', report_id FROM consumption
    UNION SELECT disco, affected_state, 'outages', report_id FROM outages
)
SELECT
    disco_name,
    state,
    bool_or(source = 'licence') AS is_licensed,
    count(*) FILTER (source = 'consumption') AS consumption_reports,
    count(*) FILTER (source = 'outages') AS outage_reports
FROM mentions SEMI JOIN discos USING (disco_name)
WHERE state IS NOT NULL
GROUP BY ALL
