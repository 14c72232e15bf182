-- The messages that are alerts, decoded.
SELECT message_id, topic_partition, received_at,
       make_timestamptz((try_cast(document ->> '$.timestamp' AS DECIMAL(16, 6))::DECIMAL(26, 6)
                         * 1000000)::BIGINT) AS event_time,
       document ->> '$.city' AS city,
       CASE WHEN json_type(document, '$.alert') = 'VARCHAR' THEN document ->> '$.alert' END AS alert,
       try_cast(document ->> '$.severity' AS INTEGER) AS severity
FROM checked_messages
WHERE status = 'ok'
