-- Renewable reports, cleaned, keyed and typed, each with any reason to reject it.
WITH typed AS (
    SELECT
        received_at, record_date, renewable_type, report_id, site_id,
        (record_date - DATE '2018-12-31')::INT AS date_key,
        list_position(['Solar_PV', 'Small_Hydro', 'Wind', 'Biomass'], renewable_type) AS type_key,
        state,
        TRY_CAST(installed_capacity_mw::VARCHAR AS DECIMAL(10, 2)) AS installed_capacity_mw,
        TRY_CAST(generation_mwh::VARCHAR AS DECIMAL(12, 2)) AS generation_mwh,
        TRY_CAST(capacity_factor_pct::VARCHAR AS DECIMAL(6, 2)) AS capacity_factor_pct,
        TRY_CAST(grid_share_pct::VARCHAR AS DECIMAL(8, 4)) AS grid_share_pct,
        TRY_CAST(co2_avoided_tonnes::VARCHAR AS DECIMAL(12, 2)) AS co2_avoided_tonnes,
        TRY_CAST(round(project_count) AS INT) AS project_count,
        TRY_CAST(investment_usd_millions::VARCHAR AS DECIMAL(12, 2)) AS investment_usd_millions,
        TRY_CAST(lcoe_estimate_usd_mwh::VARCHAR AS DECIMAL(8, 2)) AS lcoe_estimate_usd_mwh,
        list_count([
            installed_capacity_mw, generation_mwh, capacity_factor_pct, grid_share_pct,
            co2_avoided_tonnes, project_count, investment_usd_millions, lcoe_estimate_usd_mwh
        ]) AS numbers_reported
    FROM $clean_renewable
)
SELECT
    * EXCLUDE numbers_reported,
    CASE
        WHEN type_key IS NULL THEN 'unknown_type'
        WHEN length(state) > 40 THEN 'too_long'
        WHEN numbers_reported > list_count([
            installed_capacity_mw, generation_mwh, capacity_factor_pct, grid_share_pct,
            co2_avoided_tonnes, project_count, investment_usd_millions, lcoe_estimate_usd_mwh
        ]) THEN 'overflow'
    END AS fault,
    CASE WHEN date_key BETWEEN 1 AND 2192 THEN fault ELSE 'no_date' END AS reason
FROM typed
