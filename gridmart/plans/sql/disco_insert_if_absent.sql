WITH accepted AS (
    SELECT *
    FROM disco_filings
    WHERE length(disco_name) <= 60 AND length(region) <= 30
        AND coalesce(length(headquarters), 0) <= 60
        AND disco_name NOT IN (SELECT disco_name FROM discos)
    QUALIFY row_number() OVER (PARTITION BY disco_name ORDER BY filed_at, filing_id) = 1
)
SELECT * EXCLUDE (license_number, is_active), NULL::BIGINT AS filing_id FROM $dim_disco
UNION ALL
SELECT
    ((SELECT count(*) FROM discos) + row_number() OVER (ORDER BY filed_at, filing_id))::INT,
    disco_name,
    region,
    headquarters,
    states_covered,
    TRY_CAST(privatised_year AS SMALLINT),
    filing_id
FROM accepted
