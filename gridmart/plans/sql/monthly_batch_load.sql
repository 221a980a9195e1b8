WITH batched AS (SELECT *, date_trunc('month', received_at)::DATE AS batch
    FROM $consumption_numbers),
received AS (
    SELECT batch, count(*) AS rows_read, median(energy_billed_mwh) AS median_billed_mwh
    FROM batched
    GROUP BY batch
),
loaded AS (
    SELECT
        batch,
        count(*) AS rows_loaded,
        sum(energy_injected_mwh) AS injected_mwh,
        sum(energy_billed_mwh) AS billed_mwh,
        sum(revenue_collected_ngn_m) AS collected_ngn_m
    FROM $judged_consumption_batches
    WHERE reason IS NULL
    GROUP BY batch
)
SELECT batch AS batch_month, rows_read, median_billed_mwh, coalesce(rows_loaded, 0) AS rows_loaded,
    injected_mwh, billed_mwh, collected_ngn_m
FROM received LEFT JOIN loaded USING (batch)
