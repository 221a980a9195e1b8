-- The rows of a table `batched`, cleaned with the medians of their own `batch`.
WITH medians AS (
    SELECT batch, (quantile_disc(COLUMNS(* EXCLUDE batch), 0.5)
        - quantile_disc(-COLUMNS(* EXCLUDE batch), 0.5)) / 2
    FROM (
        SELECT batch, year, month, quarter, energy_injected_mwh, energy_billed_mwh,
            system_loss_mwh, loss_rate_pct, tariff_rate_ngn_kwh, revenue_ngn_millions,
            customer_count, collection_efficiency_pct, hours_of_supply
        FROM batched
    )
    GROUP BY batch
),
filled AS (
    SELECT n.* REPLACE (
        coalesce(n.year, m.year) AS year,
        coalesce(n.month, m.month) AS month,
        coalesce(n.energy_injected_mwh, m.energy_injected_mwh) AS energy_injected_mwh,
        coalesce(n.energy_billed_mwh, m.energy_billed_mwh) AS energy_billed_mwh,
        coalesce(n.system_loss_mwh, m.system_loss_mwh) AS system_loss_mwh,
        coalesce(n.loss_rate_pct, m.loss_rate_pct) AS loss_rate_pct,
        coalesce(n.tariff_rate_ngn_kwh, m.tariff_rate_ngn_kwh) AS tariff_rate_ngn_kwh,
        coalesce(n.revenue_ngn_millions, m.revenue_ngn_millions) AS revenue_ngn_millions,
        coalesce(n.customer_count, m.customer_count) AS customer_count,
        coalesce(n.collection_efficiency_pct, m.collection_efficiency_pct)
            AS collection_efficiency_pct,
        coalesce(n.hours_of_supply, m.hours_of_supply) AS hours_of_supply,
        coalesce(n.quarter, m.quarter) AS quarter
    )
    FROM batched n JOIN medians m ON n.batch = m.batch
),
clipped AS (
    SELECT * REPLACE (
        CASE WHEN energy_injected_mwh IS NOT NULL
            THEN least(greatest(energy_injected_mwh, 0), 200000) END AS energy_injected_mwh,
        CASE WHEN energy_billed_mwh IS NOT NULL
            THEN least(greatest(energy_billed_mwh, 0), 150000) END AS energy_billed_mwh,
        CASE WHEN loss_rate_pct IS NOT NULL
            THEN least(greatest(loss_rate_pct, 0), 80) END AS loss_rate_pct,
        CASE WHEN tariff_rate_ngn_kwh IS NOT NULL
            THEN least(greatest(tariff_rate_ngn_kwh, 1), 200) END AS tariff_rate_ngn_kwh,
        CASE WHEN hours_of_supply IS NOT NULL
            THEN least(greatest(hours_of_supply, 0), 24) END AS hours_of_supply,
        CASE WHEN collection_efficiency_pct IS NOT NULL
            THEN least(greatest(collection_efficiency_pct, 0), 100) END AS collection_efficiency_pct
    )
    FROM filled
)
SELECT
    clipped.*,
    loss_rate_pct AS atc_c_loss_pct,
    round_even(revenue_ngn_millions * collection_efficiency_pct / 100 * 100, 0) / 100
        AS revenue_collected_ngn_m,
    round_even(energy_billed_mwh * 1000 / nullif(customer_count, 0) * 100, 0) / 100
        AS energy_per_customer_kwh,
    CASE
        WHEN hours_of_supply > 16 THEN 'Band A'
        WHEN hours_of_supply > 12 THEN 'Band B'
        WHEN hours_of_supply > 8 THEN 'Band C'
        WHEN hours_of_supply > 4 THEN 'Band D'
        WHEN hours_of_supply > 0 THEN 'Band E'
    END AS tariff_band,
    discos.region
FROM clipped LEFT JOIN discos ON disco = disco_name
