SELECT DISTINCT
    ticket_ref,
    report_id,
    fault_tickets.disco,
    trunc((epoch_us(outages.received_at) - epoch_us(fault_tickets.received_at)) / 1e6)::BIGINT
        AS lag_seconds,
    resolved
FROM fault_tickets
LEFT JOIN outages ON outage_id = upper(left(ticket_ref, 12))
    AND abs(epoch_us(outages.received_at) - epoch_us(fault_tickets.received_at)) <= 168 * 3.6e9
