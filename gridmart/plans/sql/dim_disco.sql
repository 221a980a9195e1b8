SELECT
    (row_number() OVER (ORDER BY disco_name))::INT AS disco_key,
    disco_name,
    region,
    headquarters,
    states_covered,
    TRY_CAST(privatised_year AS SMALLINT) AS privatised_year,
    NULL::VARCHAR AS license_number,
    TRUE AS is_active
FROM discos
