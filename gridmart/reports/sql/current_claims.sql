-- The current consumption facts, without the hours of supply that cleaning filled in.
SELECT * REPLACE (
    if(report_id IN (SELECT report_id FROM consumption WHERE NOT isnan(hours_of_supply)),
        hours_of_supply, NULL) AS hours_of_supply)
FROM $versioned_consumption_facts
WHERE is_current
