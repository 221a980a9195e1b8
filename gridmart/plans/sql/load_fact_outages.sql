SELECT * EXCLUDE (received_at, disco_name) FROM $outage_facts
