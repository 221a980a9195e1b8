-- The loadable renewable reports, with the date and technology behind their keys.
SELECT * EXCLUDE (fault, reason)
    RENAME (record_date AS full_date)
FROM $judged_renewable
WHERE reason IS NULL
