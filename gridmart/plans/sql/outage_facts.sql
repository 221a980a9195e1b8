-- The outage reports that become facts, with the name behind their distributor key.
SELECT * EXCLUDE (fault, reason)
    RENAME (disco AS disco_name)
FROM $judged_outages
WHERE reason IS NULL
