WITH per_rule AS (
    SELECT
        column_name,
        rules.min_value,
        rules.max_value,
        count(*) FILTER (coalesce(value, median_value) < rules.min_value) AS below_count,
        count(*) FILTER (coalesce(value, median_value) > rules.max_value) AS above_count
    FROM $consumption_ranges rules LEFT JOIN $consumption_cells USING (column_name)
    GROUP BY ALL
)
SELECT *, below_count + above_count AS anomaly_count
FROM (
    FROM per_rule
    UNION ALL
    SELECT 'total', NULL, NULL, sum(below_count)::BIGINT, sum(above_count)::BIGINT FROM per_rule
)
