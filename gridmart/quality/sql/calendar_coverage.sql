SELECT
    days.*,
    year(full_date)::SMALLINT AS year,
    quarter(full_date)::SMALLINT AS quarter,
    'Q' || quarter(full_date) || ' ' || year(full_date) AS quarter_label,
    month(full_date)::SMALLINT AS month,
    monthname(full_date) AS month_name,
    day(full_date)::SMALLINT AS day_of_month,
    dayname(full_date) AS day_of_week,
    isodow(full_date) > 5 AS is_weekend,
    year(full_date)::SMALLINT AS fiscal_year,
    (SELECT count(*) FROM $consumption_facts WHERE date_key = days.date_key) AS consumption_facts,
    (SELECT count(*) FROM $outage_facts WHERE date_key = days.date_key) AS outages_facts,
    (SELECT count(*) FROM $renewable_facts WHERE date_key = days.date_key) AS renewable_facts
FROM (SELECT range::INT AS date_key, DATE '2018-12-31' + date_key AS full_date
    FROM range(1, 2193)) days
