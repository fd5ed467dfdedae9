-- Everything logged for the operation of the latest failed request, oldest first.
WITH op AS (
  SELECT operation_id FROM request_log WHERE success = false ORDER BY timestamp DESC LIMIT 1
)
SELECT 'requests' AS source, timestamp AT TIME ZONE 'UTC' AS timestamp, operation_id, name, success, result_code,
       duration, NULL::VARCHAR AS type, NULL::VARCHAR AS target, NULL::VARCHAR AS outer_message,
       NULL::INTEGER AS severity_level
FROM request_log WHERE operation_id = (SELECT operation_id FROM op)
UNION ALL
SELECT 'dependencies', timestamp AT TIME ZONE 'UTC', operation_id, name, success, result_code, duration, type, target,
       NULL, NULL
FROM dependency_log WHERE operation_id = (SELECT operation_id FROM op)
UNION ALL
SELECT 'exceptions', timestamp AT TIME ZONE 'UTC', operation_id, NULL, NULL, NULL, NULL, type, NULL, outer_message,
       severity_level
FROM exception_log WHERE operation_id = (SELECT operation_id FROM op)
ORDER BY timestamp
