WITH current_plans AS (
    SELECT max(plan_id) AS plan_id, feeder_id, customer_class, plan_year
    FROM demand_plans
    WHERE feeder_id IS NOT NULL AND customer_class IS NOT NULL AND plan_year IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT plan_id, projected.energy_injected_mwh AS planned, reported.energy_injected_mwh AS actual
    FROM current_plans
    JOIN $demand_projection projected USING (plan_id, plan_year)
    JOIN $consumption_restatement_merge reported USING (feeder_id, customer_class)
    WHERE year(report_month) = plan_year AND month(report_month) = month
        AND planned IS NOT NULL AND actual BETWEEN 0 AND 200000
)
SELECT
    current_plans.*,
    count(planned)::INT AS months_compared,
    sum(planned) AS planned_mwh,
    sum(actual) AS actual_mwh,
    100 * sum(actual) / nullif(sum(planned), 0) AS attainment_pct
FROM current_plans LEFT JOIN compared USING (plan_id)
GROUP BY ALL
