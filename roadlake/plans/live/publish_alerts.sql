SELECT reported_at AS event_time, city, 'Accident Reported' AS alert, severity
FROM alert_outbox
WHERE reported_at IS NOT NULL AND city <> '' AND severity BETWEEN 1 AND 5
