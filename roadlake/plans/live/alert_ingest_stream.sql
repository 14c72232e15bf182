SELECT message_id, status, event_time, city, alert, severity
FROM checked_messages LEFT JOIN valid_alerts USING (message_id)
