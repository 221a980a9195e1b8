WITH losses AS (
    SELECT
        year(full_date)::INT AS year,
        disco_name,
        100 * (1 - sum(energy_billed_mwh)::DOUBLE / nullif(sum(energy_injected_mwh), 0)
            * (sum(revenue_collected_ngn_m)::DOUBLE / nullif(sum(revenue_ngn_millions), 0)))
            AS loss_pct
    FROM $consumption_facts
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY year ORDER BY loss_pct))::INT AS loss_rank
    FROM losses
    WHERE loss_pct IS NOT NULL
)
SELECT ranked.*, previous.loss_pct AS previous_loss_pct, previous.loss_rank AS previous_rank
FROM ranked
LEFT JOIN ranked previous ON previous.disco_name = ranked.disco_name
    AND previous.year = ranked.year - 1
