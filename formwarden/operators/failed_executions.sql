-- Failed executions of the seven days before the report time, newest first.
-- Report time: the first midnight (UTC) after the latest request.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM request_log
)
SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, name, result_code, duration, operation_id
FROM request_log, t
WHERE success = false
  AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 7 DAY
  AND timestamp AT TIME ZONE 'UTC' <= t.now
ORDER BY timestamp DESC
