SELECT
    disco_name,
    band AS band_name,
    min_hours,
    count(*) AS fact_count,
    count(*) FILTER (hours_of_supply >= min_hours) AS compliant_count,
    100 * compliant_count / fact_count AS compliance_pct,
    avg(greatest(min_hours - hours_of_supply, 0)) AS mean_shortfall_hours
FROM $consumption_facts facts
LEFT JOIN feeders USING (feeder_id)
JOIN $band_promises
    ON band = if(regexp_full_match(contracted_band, 'Band [A-E]'), contracted_band, facts.band_name)
WHERE hours_of_supply IS NOT NULL
GROUP BY disco_name, band, min_hours
