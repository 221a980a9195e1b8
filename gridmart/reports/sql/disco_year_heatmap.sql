SELECT
    disco_name,
    avg(loss_rate_pct) FILTER (year(full_date) = 2019) AS y2019,
    avg(loss_rate_pct) FILTER (year(full_date) = 2020) AS y2020,
    avg(loss_rate_pct) FILTER (year(full_date) = 2021) AS y2021,
    avg(loss_rate_pct) FILTER (year(full_date) = 2022) AS y2022,
    avg(loss_rate_pct) FILTER (year(full_date) = 2023) AS y2023,
    avg(loss_rate_pct) FILTER (year(full_date) = 2024) AS y2024
FROM discos LEFT JOIN $consumption_facts USING (disco_name)
GROUP BY disco_name
