SELECT
    report_id,
    column_name,
    if(value < min_value, 'below_minimum', 'above_maximum') AS alert,
    value AS reported_value,
    if(value < min_value, min_value, max_value) AS limit_value
FROM $consumption_cells
WHERE value NOT BETWEEN min_value AND max_value
UNION
SELECT report_id, 'hours_of_supply', 'below_contract', hours_of_supply, min_hours
FROM $consumption_numbers JOIN feeders USING (feeder_id) JOIN $band_promises
    ON band = contracted_band
WHERE hours_of_supply >= 0 AND hours_of_supply < min_hours
