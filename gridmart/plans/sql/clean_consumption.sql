WITH batched AS (SELECT *, 0 AS batch FROM $consumption_numbers)
SELECT * EXCLUDE batch FROM $clean_consumption_batches
