WITH served AS (
    SELECT disco_name, year, avg(customers) AS customers_served
    FROM (
        SELECT disco_name, year(full_date) AS year, month(full_date), sum(customer_count)
            AS customers
        FROM $consumption_facts
        GROUP BY ALL
    )
    GROUP BY ALL
),
interrupted AS (
    SELECT disco_name, year(start_datetime)::INT AS year, sum(saidi_minutes) AS customer_minutes,
        sum(customers_affected)::BIGINT AS customers_interrupted
    FROM $outage_facts
    GROUP BY ALL
)
SELECT
    interrupted.*,
    customers_served,
    customer_minutes / nullif(customers_served, 0) AS saidi,
    customers_interrupted / nullif(customers_served, 0) AS saifi
FROM interrupted LEFT JOIN served USING (disco_name, year)
