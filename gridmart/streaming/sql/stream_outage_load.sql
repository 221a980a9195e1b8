SELECT * FROM $load_fact_outages
