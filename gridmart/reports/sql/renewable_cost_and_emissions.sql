SELECT
    * EXCLUDE cost,
    100 * generation_mwh::DOUBLE / (12 * 3200000) AS grid_share_pct,
    generation_mwh::DOUBLE * cost / 1000000 AS energy_cost_usd_m,
    generation_mwh::DOUBLE
        * CASE renewable_type WHEN 'Small_Hydro' THEN 0.004 WHEN 'Biomass' THEN 0.23 ELSE 0 END
        AS own_co2_tonnes,
    co2_avoided_tonnes - own_co2_tonnes AS net_co2_avoided_tonnes
FROM (
    SELECT year(full_date)::INT AS year, renewable_type, lcoe_estimate_usd_mwh AS cost,
        sum(generation_mwh) AS generation_mwh, sum(co2_avoided_tonnes) AS co2_avoided_tonnes
    FROM $renewable_facts
    GROUP BY ALL
)
