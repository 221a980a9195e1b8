-- Consumption reports, cleaned, keyed and typed, each with any reason to reject it.
WITH batched AS (SELECT *, 0 AS batch FROM $consumption_numbers)
SELECT * EXCLUDE batch FROM $judged_consumption_batches
