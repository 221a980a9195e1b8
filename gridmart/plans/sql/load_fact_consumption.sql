SELECT * EXCLUDE (received_at, full_date, disco_name, band_name) FROM $consumption_facts
