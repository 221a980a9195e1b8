SELECT
    year::INT AS year,
    state,
    sum(injected) AS injected_mwh,
    sum(outages)::BIGINT AS outage_count,
    sum(coalesce(lost, 0)) AS mwh_lost,
    sum(coalesce(generated, 0)) AS renewable_mwh,
    100 * renewable_mwh::DOUBLE / nullif(injected_mwh, 0) AS renewable_share_pct
FROM (
    SELECT year(full_date), state, energy_injected_mwh, 0, 0, 0 FROM $consumption_facts
    UNION ALL
    SELECT year(start_datetime), affected_state, 0, 1, mwh_lost, 0 FROM $outage_facts
    UNION ALL
    SELECT year(full_date), state, 0, 0, 0, generation_mwh FROM $renewable_facts
) facts (year, state, injected, outages, lost, generated)
GROUP BY 1, 2
