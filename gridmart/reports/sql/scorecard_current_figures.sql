SELECT
    report_month,
    disco_name,
    count(*) FILTER (is_current) AS current_facts,
    count(*) FILTER (NOT is_current) AS surplus_facts,
    sum(if(is_current, energy_injected_mwh, 0)) AS injected_mwh,
    sum(if(is_current, energy_billed_mwh, 0)) AS billed_mwh,
    sum(if(is_current, coalesce(revenue_collected_ngn_m, 0), 0)) AS collected_ngn_m,
    sum(if(is_current, 0, energy_injected_mwh)) AS surplus_injected_mwh
FROM $versioned_consumption_facts
GROUP BY ALL
