SELECT * FROM $vw_renewable_summary
