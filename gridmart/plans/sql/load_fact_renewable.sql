SELECT * EXCLUDE (received_at, full_date, renewable_type) FROM $renewable_facts
