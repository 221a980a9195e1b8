WITH lists (table_name, dimension, members) AS (
    VALUES
        ('fact_consumption', 'dim_disco', (SELECT list(disco_name ORDER BY disco_name)
            FROM discos)),
        ('fact_consumption', 'dim_customer_class',
            ['Residential_LV', 'Commercial_LV', 'Industrial_HV', 'Special_Load_HV']),
        ('fact_consumption', 'dim_tariff_band', ['Band A', 'Band B', 'Band C', 'Band D', 'Band E']),
        ('fact_outages', 'dim_disco', (SELECT list(disco_name ORDER BY disco_name) FROM discos)),
        ('fact_renewable', 'dim_renewable_type', ['Solar_PV', 'Small_Hydro', 'Wind', 'Biomass'])
),
uses (table_name, dimension, member_key, facts) AS (
    SELECT table_name, dimension, unnest(range(1, len(members) + 1))::INT, 0 FROM lists
    UNION ALL
    SELECT 'fact_consumption', unnest(['dim_disco', 'dim_customer_class', 'dim_tariff_band']),
        unnest([disco_key, class_key, band_key]), 1
    FROM $consumption_facts
    UNION ALL SELECT 'fact_outages', 'dim_disco', disco_key, 1 FROM $outage_facts
    UNION ALL SELECT 'fact_renewable', 'dim_renewable_type', type_key, 1 FROM $renewable_facts
)
SELECT table_name, dimension, member_key, members[member_key] AS member, sum(facts)::BIGINT
    AS fact_count
FROM uses JOIN lists USING (table_name, dimension)
GROUP BY ALL
