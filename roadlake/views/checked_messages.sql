-- Every message with its parsed payload and the first fault in it.
SELECT *,
       CASE
           WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
           WHEN (json_type(document, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND try_cast(document ->> '$.timestamp' AS DOUBLE) BETWEEN 0 AND 4e9) IS NOT TRUE
               THEN 'bad_timestamp'
           WHEN (json_type(document, '$.city') = 'VARCHAR' AND (document ->> '$.city') <> '')
               IS NOT TRUE THEN 'bad_city'
           WHEN (json_type(document, '$.severity') IN ('UBIGINT', 'BIGINT')
                 AND try_cast(document ->> '$.severity' AS INTEGER) BETWEEN 1 AND 5) IS NOT TRUE
               THEN 'bad_severity'
           ELSE 'ok'
       END AS status
FROM (SELECT *, try_cast(payload AS JSON) AS document FROM alert_messages)
