WITH cleaned AS (
    SELECT *, least(greatest(coalesce(value, median_value), min_value), max_value) AS clean_value
    FROM $consumption_cells
    WHERE column_name NOT IN ('year', 'month') AND median_value IS NOT NULL
)
SELECT DISTINCT report_id, column_name, value AS raw_value, clean_value, CASE
    WHEN value IS NOT NULL THEN 'clipped'
    WHEN clean_value = median_value THEN 'filled'
    ELSE 'filled_and_clipped'
END AS change_kind
FROM cleaned
WHERE value IS DISTINCT FROM clean_value
