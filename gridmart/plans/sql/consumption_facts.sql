-- The loadable consumption reports, with the date and names behind their keys.
SELECT * EXCLUDE (fault, reason)
    RENAME (record_date AS full_date, disco AS disco_name, tariff_band AS band_name)
FROM $judged_consumption
WHERE reason IS NULL
